-- Per mapped area and type: count, area total and the two shares.
WITH mapped AS (
    SELECT m.area, v.type_object
    FROM (SELECT type_object, regexp_replace(replace(district, 'район', ''), '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS district FROM venue) v
    LEFT JOIN district_area m ON v.district = m.district),
c AS (SELECT area, type_object, count(*) AS n FROM mapped GROUP BY ALL),
t AS (SELECT area, type_object, n, sum(n) OVER (PARTITION BY area) AS area_total,
             sum(n) OVER (PARTITION BY type_object) AS city FROM c)
SELECT area, type_object, n::BIGINT AS n, area_total::BIGINT AS area_total,
       n / city * 100 AS pct_of_type, n / area_total * 100 AS pct_of_area
FROM t WHERE area IS NOT NULL
