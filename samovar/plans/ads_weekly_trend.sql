-- Impressions and CTR per week, country and platform, with the change from the week before.
WITH rows AS (
    SELECT * REPLACE (upper(trim(country_code)) AS country_code), upper(trim(country_code)) AS country
    FROM (SELECT DISTINCT * FROM ad_daily
          WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-01-14' AND breakdown_set = 'geo')
    WHERE country_code IS NOT NULL),
per AS (
    SELECT CAST(floor(datediff('day', DATE '2021-01-01', date) / 7) AS INTEGER) AS week, country, platform,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           CASE WHEN sum(impressions) > 0 THEN sum(clicks)::DOUBLE / sum(impressions)::DOUBLE END AS ctr
    FROM rows GROUP BY ALL)
SELECT c.week, c.country, c.platform, c.impressions, c.clicks, c.ctr,
       (c.impressions - p.impressions)::BIGINT AS impressions_change, c.ctr - p.ctr AS ctr_change
FROM per c LEFT JOIN per p
  ON p.country = c.country AND p.platform IS NOT DISTINCT FROM c.platform AND p.week = c.week - 1
