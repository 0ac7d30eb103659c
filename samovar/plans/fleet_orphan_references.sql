-- Non-null references without a parent row.
SELECT 'taxi_car' AS table_name, 'brand_class' AS column_name, id AS row_id, brand_class AS value
FROM taxi_car WHERE brand_class IS NOT NULL AND brand_class NOT IN (SELECT id FROM taxi_car_type)
UNION ALL
SELECT 'taxi_car_type', 'class_id', id, class_id
FROM taxi_car_type WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT id FROM taxi_car_class)
UNION ALL
SELECT 'taxi_assignment', 'auto_id', id, auto_id
FROM taxi_assignment WHERE auto_id IS NOT NULL AND auto_id NOT IN (SELECT id FROM taxi_car)
UNION ALL
SELECT 'taxi_assignment', 'driver_id', id, driver_id
FROM taxi_assignment WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM taxi_driver)
UNION ALL
SELECT 'taxi_order', 'driver_car_id', id, driver_car_id
FROM taxi_order WHERE driver_car_id IS NOT NULL AND driver_car_id NOT IN (SELECT id FROM taxi_assignment)
UNION ALL
SELECT 'taxi_order', 'tariff_id', id, tariff_id
FROM taxi_order WHERE tariff_id IS NOT NULL AND tariff_id NOT IN (SELECT id FROM taxi_tariff)
UNION ALL
SELECT 'taxi_payment', 'order_id', id, order_id
FROM taxi_payment WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM taxi_order)
