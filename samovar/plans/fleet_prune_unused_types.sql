-- Car types that no ordered car has.
WITH used_cars AS (
    SELECT DISTINCT a.auto_id FROM taxi_assignment a
    WHERE a.id IN (SELECT driver_car_id FROM taxi_order))
SELECT ct.id FROM taxi_car_type ct
WHERE ct.id NOT IN (SELECT brand_class FROM taxi_car WHERE id IN (SELECT auto_id FROM used_cars) AND brand_class IS NOT NULL)
