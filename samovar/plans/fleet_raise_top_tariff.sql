-- Tariffs with the top price-sum tariff raised by 10%.
WITH score AS (
    SELECT t.id, t.price * count(*) AS s
    FROM taxi_order o JOIN taxi_tariff t ON o.tariff_id = t.id
    GROUP BY t.id, t.price),
winner AS (SELECT id FROM score ORDER BY s DESC, id ASC LIMIT 1)
SELECT id, name_tariff,
       CASE WHEN id IN (SELECT id FROM winner) THEN CAST(round(price * 1.10, 2) AS DECIMAL(9,2)) ELSE price END AS price,
       time_of_day, area
FROM taxi_tariff
