-- Paid orders of the latest calendar month, with driver totals.
WITH rows AS (
    SELECT o.id AS order_id, p.id AS payment_id, o.date_order, o.address_innings,
           CAST(round(p.actual_route_length * t.price, 2) AS DECIMAL(9,2)) AS cost,
           d.name, d.surname, d.patronymic, a.driver_id
    FROM taxi_payment p
    JOIN taxi_order o ON p.order_id = o.id
    LEFT JOIN taxi_tariff t ON o.tariff_id = t.id
    LEFT JOIN taxi_assignment a ON o.driver_car_id = a.id
    LEFT JOIN taxi_driver d ON a.driver_id = d.id
    WHERE date_trunc('month', o.date_order) = (SELECT max(date_trunc('month', date_order)) FROM taxi_order))
SELECT order_id, payment_id, date_order, address_innings, cost, name, surname, patronymic,
       CASE WHEN driver_id IS NOT NULL
            THEN CAST(sum(cost) OVER (PARTITION BY driver_id) AS DECIMAL(19,2)) END AS driver_total
FROM rows
