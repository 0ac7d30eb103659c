WITH met AS (
  SELECT p.id, p.order_id, p.actual_route_length, o.id AS met, o.tariff_id, t.id AS known,
         round(CAST(p.actual_route_length AS decimal(18,4)) * t.price, 2) AS exact
  FROM taxi_payment p LEFT JOIN taxi_order o ON o.id = p.order_id LEFT JOIN taxi_tariff t ON t.id = o.tariff_id
)
SELECT id, order_id, actual_route_length,
       CAST(CASE WHEN abs(exact) < 10000000 THEN exact END AS decimal(9,2)) AS cost,
       CASE WHEN met IS NULL THEN 'missing_order' WHEN tariff_id IS NULL THEN 'null_tariff'
            WHEN known IS NULL THEN 'unknown_tariff' WHEN abs(exact) >= 10000000 THEN 'too_large' END AS reason
FROM met
