-- Economy and Business assignments used by at least one order of 2023.
SELECT cc.class_type, count(*)::BIGINT AS n
FROM taxi_assignment a
JOIN taxi_car c ON a.auto_id = c.id
JOIN taxi_car_type ct ON c.brand_class = ct.id
JOIN taxi_car_class cc ON ct.class_id = cc.id
WHERE a.id IN (SELECT driver_car_id FROM taxi_order WHERE year(date_order) = 2023)
  AND cc.class_type IN ('Economy', 'Business')
GROUP BY cc.class_type
