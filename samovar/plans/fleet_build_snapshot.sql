-- Rows in, kept and quarantined per fleet table; unpriceable payments are quarantined too.
WITH violations AS (
    SELECT 'taxi_car_class' AS table_name, 'width' AS rule, id AS row_id FROM taxi_car_class WHERE length(class_type) > 255
    UNION ALL SELECT 'taxi_car_type', 'width', id FROM taxi_car_type WHERE length(brand_name) > 255
    UNION ALL SELECT 'taxi_tariff', 'not_null', id FROM taxi_tariff WHERE price IS NULL
    UNION ALL SELECT 'taxi_tariff', 'positive', id FROM taxi_tariff WHERE price <= 0
    UNION ALL SELECT 'taxi_tariff', 'domain', id FROM taxi_tariff
        WHERE time_of_day NOT IN ('День', 'Ночь') OR area NOT IN ('МКАД', 'за МКАД', 'Подмосковье')
    UNION ALL SELECT 'taxi_tariff', 'width', id FROM taxi_tariff
        WHERE length(name_tariff) > 255 OR length(time_of_day) > 255 OR length(area) > 255
    UNION ALL SELECT 'taxi_driver', 'not_null', id FROM taxi_driver
        WHERE inn IS NULL OR name IS NULL OR surname IS NULL OR date_of_birth IS NULL
    UNION ALL SELECT 'taxi_driver', 'pattern', id FROM taxi_driver WHERE NOT regexp_full_match(inn, '[0-9]{12}')
    UNION ALL SELECT 'taxi_driver', 'age', id FROM taxi_driver
        WHERE NOT (date_of_birth BETWEEN DATE '1955-01-01' AND DATE '2007-01-01')
    UNION ALL SELECT 'taxi_driver', 'width', id FROM taxi_driver
        WHERE length(inn) > 15 OR length(name) > 255 OR length(surname) > 255 OR length(patronymic) > 255
           OR length(series) > 10 OR length(passport_number) > 10
    UNION ALL SELECT 'taxi_car', 'not_null', id FROM taxi_car
        WHERE state_number IS NULL OR color IS NULL OR date_of_prediction IS NULL OR brand_class IS NULL
    UNION ALL SELECT 'taxi_car', 'pattern', id FROM taxi_car
        WHERE NOT regexp_full_match(state_number, '(?i)[АВЕКМНОРСТУХ][0-9]{3}[АВЕКМНОРСТУХ]{2}[0-9]{2,3}')
    UNION ALL SELECT 'taxi_car', 'width', id FROM taxi_car WHERE length(state_number) > 9 OR length(color) > 20
    UNION ALL SELECT 'taxi_assignment', 'not_null', id FROM taxi_assignment WHERE auto_id IS NULL OR driver_id IS NULL
    UNION ALL SELECT 'taxi_order', 'not_null', id FROM taxi_order
        WHERE driver_car_id IS NULL OR date_order IS NULL OR address_innings IS NULL OR address_delivery IS NULL
           OR count_passenger IS NULL OR estimated_route_length IS NULL
    UNION ALL SELECT 'taxi_order', 'positive', id FROM taxi_order WHERE count_passenger <= 0 OR estimated_route_length <= 0
    UNION ALL SELECT 'taxi_order', 'width', id FROM taxi_order
        WHERE length(address_innings) > 255 OR length(address_delivery) > 255
    UNION ALL SELECT 'taxi_payment', 'not_null', id FROM taxi_payment
        WHERE order_id IS NULL OR actual_route_length IS NULL OR cost IS NULL
    UNION ALL SELECT 'taxi_payment', 'positive', id FROM taxi_payment WHERE actual_route_length <= 0 OR cost <= 0
    UNION ALL SELECT 'taxi_car', 'unique', id FROM taxi_car
        WHERE state_number IN (SELECT state_number FROM taxi_car GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'taxi_driver', 'unique', id FROM taxi_driver
        WHERE inn IN (SELECT inn FROM taxi_driver GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'taxi_driver', 'unique', id FROM taxi_driver
        WHERE (series, passport_number) IN (SELECT (series, passport_number) FROM taxi_driver
            WHERE series IS NOT NULL AND passport_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'taxi_assignment', 'unique', id FROM taxi_assignment
        WHERE (auto_id, driver_id) IN (SELECT (auto_id, driver_id) FROM taxi_assignment
            WHERE auto_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'taxi_payment', 'unique', id FROM taxi_payment
        WHERE order_id IN (SELECT order_id FROM taxi_payment GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'taxi_tariff', 'unique', id FROM taxi_tariff
        WHERE (time_of_day, area, name_tariff) IN (SELECT (time_of_day, area, name_tariff) FROM taxi_tariff
            WHERE time_of_day IS NOT NULL AND area IS NOT NULL AND name_tariff IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'taxi_car_type', 'unique', id FROM taxi_car_type
        WHERE (brand_id, class_id) IN (SELECT (brand_id, class_id) FROM taxi_car_type
            WHERE brand_id IS NOT NULL AND class_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'taxi_car_class', 'unique', id FROM taxi_car_class
        WHERE class_type IN (SELECT class_type FROM taxi_car_class GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'taxi_car', 'foreign_key', id FROM taxi_car
        WHERE brand_class IS NOT NULL AND brand_class NOT IN (SELECT id FROM taxi_car_type)
    UNION ALL SELECT 'taxi_car_type', 'foreign_key', id FROM taxi_car_type
        WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT id FROM taxi_car_class)
    UNION ALL SELECT 'taxi_assignment', 'foreign_key', id FROM taxi_assignment
        WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM taxi_driver)
    UNION ALL SELECT 'taxi_order', 'foreign_key', id FROM taxi_order
        WHERE driver_car_id IS NOT NULL AND driver_car_id NOT IN (SELECT id FROM taxi_assignment)
    UNION ALL SELECT 'taxi_order', 'foreign_key', id FROM taxi_order
        WHERE tariff_id IS NOT NULL AND tariff_id NOT IN (SELECT id FROM taxi_tariff)
    UNION ALL SELECT 'taxi_payment', 'foreign_key', id FROM taxi_payment
        WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM taxi_order)
),
unpriced AS (
    SELECT 'taxi_payment' AS table_name, 'priced' AS rule, p.id AS row_id
    FROM taxi_payment p
    LEFT JOIN taxi_order o ON p.order_id = o.id
    LEFT JOIN taxi_tariff t ON o.tariff_id = t.id
    WHERE o.id IS NULL OR t.id IS NULL),
bad AS (SELECT DISTINCT table_name, row_id FROM (SELECT * FROM violations UNION ALL SELECT * FROM unpriced)),
rows_in AS (
    SELECT 'taxi_car_class' AS table_name, count(*) AS n FROM taxi_car_class
    UNION ALL SELECT 'taxi_car_type', count(*) FROM taxi_car_type
    UNION ALL SELECT 'taxi_tariff', count(*) FROM taxi_tariff
    UNION ALL SELECT 'taxi_driver', count(*) FROM taxi_driver
    UNION ALL SELECT 'taxi_car', count(*) FROM taxi_car
    UNION ALL SELECT 'taxi_assignment', count(*) FROM taxi_assignment
    UNION ALL SELECT 'taxi_order', count(*) FROM taxi_order
    UNION ALL SELECT 'taxi_payment', count(*) FROM taxi_payment),
quarantined AS (SELECT table_name, count(*) AS q FROM bad GROUP BY table_name)
SELECT r.table_name, r.n::BIGINT AS rows_in, (r.n - coalesce(q.q, 0))::BIGINT AS rows_kept,
       coalesce(q.q, 0)::BIGINT AS rows_quarantined
FROM rows_in r LEFT JOIN quarantined q USING (table_name)
