-- Tariffs with the top-revenue tariff raised by 10%.
WITH priced AS (
    SELECT p.id, p.order_id, p.actual_route_length, o.tariff_id, t.price,
           o.driver_car_id, o.date_order,
           CAST(round(p.actual_route_length * t.price, 2) AS DECIMAL(9,2)) AS cost,
           CASE WHEN o.id IS NULL THEN 'missing_order'
                WHEN o.tariff_id IS NULL THEN 'null_tariff'
                WHEN t.id IS NULL THEN 'unknown_tariff' END AS reason
    FROM taxi_payment p
    LEFT JOIN taxi_order o ON p.order_id = o.id
    LEFT JOIN taxi_tariff t ON o.tariff_id = t.id
),
score AS (SELECT tariff_id AS id, sum(cost) AS s FROM priced WHERE reason IS NULL GROUP BY tariff_id),
winner AS (SELECT id FROM score ORDER BY s DESC, id ASC LIMIT 1)
SELECT id, name_tariff,
       CASE WHEN id IN (SELECT id FROM winner) THEN CAST(round(price * 1.10, 2) AS DECIMAL(9,2)) ELSE price END AS price,
       time_of_day, area
FROM taxi_tariff
