-- Orders of 2023 served by Economy and by Business cars.
SELECT cc.class_type, count(*)::BIGINT AS n
FROM taxi_order o JOIN taxi_assignment a ON o.driver_car_id = a.id
JOIN taxi_car c ON a.auto_id = c.id
JOIN taxi_car_type ct ON c.brand_class = ct.id
JOIN taxi_car_class cc ON ct.class_id = cc.id
WHERE year(o.date_order) = 2023 AND cc.class_type IN ('Economy', 'Business')
GROUP BY cc.class_type
