-- Cars never used by an order.
WITH used_cars AS (
    SELECT DISTINCT a.auto_id FROM taxi_assignment a
    WHERE a.id IN (SELECT driver_car_id FROM taxi_order))
SELECT c.id FROM taxi_car c WHERE c.id NOT IN (SELECT auto_id FROM used_cars WHERE auto_id IS NOT NULL)
