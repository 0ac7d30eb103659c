-- Paid rides and priced revenue per calendar month and car class.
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
SELECT CAST(date_trunc('month', p.date_order) AS DATE) AS month, cc.class_type,
       count(*)::BIGINT AS rides, CAST(sum(p.cost) AS DECIMAL(19,2)) AS revenue
FROM priced p JOIN taxi_assignment a ON p.driver_car_id = a.id
JOIN taxi_car c ON a.auto_id = c.id
JOIN taxi_car_type ct ON c.brand_class = ct.id
JOIN taxi_car_class cc ON ct.class_id = cc.id
WHERE p.reason IS NULL AND p.date_order IS NOT NULL
GROUP BY 1, 2
