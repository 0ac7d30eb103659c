-- Drivers of the dearest priced ride.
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
top AS (SELECT * FROM priced WHERE reason IS NULL AND cost = (SELECT max(cost) FROM priced WHERE reason IS NULL))
SELECT DISTINCT d.id AS driver_id, d.name, d.surname, d.patronymic, top.cost AS top_cost
FROM top JOIN taxi_assignment a ON top.driver_car_id = a.id
JOIN taxi_driver d ON a.driver_id = d.id
