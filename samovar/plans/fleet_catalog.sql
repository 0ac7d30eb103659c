-- Car types with their brand and class names.
SELECT ct.id, ct.brand_name, cc.class_type
FROM taxi_car_type ct JOIN taxi_car_class cc ON ct.class_id = cc.id
