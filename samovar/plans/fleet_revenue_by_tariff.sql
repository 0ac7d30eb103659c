-- Orders, paid rides and priced revenue per tariff.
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
)
SELECT t.id AS tariff_id,
       (SELECT count(*) FROM taxi_order o WHERE o.tariff_id = t.id)::BIGINT AS orders,
       (SELECT count(*) FROM priced p WHERE p.tariff_id = t.id AND p.reason IS NULL)::BIGINT AS paid,
       CAST(coalesce((SELECT sum(cost) FROM priced p WHERE p.tariff_id = t.id AND p.reason IS NULL), 0) AS DECIMAL(19,2)) AS revenue
FROM taxi_tariff t
