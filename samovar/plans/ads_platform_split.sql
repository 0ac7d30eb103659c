-- Impressions, clicks, CTR and CPM by platform and by country and platform.
WITH rows AS (
    SELECT * REPLACE (upper(trim(country_code)) AS country_code), upper(trim(country_code)) AS country
    FROM (SELECT DISTINCT * FROM ad_daily
          WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-01-14' AND breakdown_set = 'geo')
    WHERE country_code IS NOT NULL)
SELECT CASE WHEN grouping(country) = 1 THEN 'platform' ELSE 'country_platform' END AS level,
       country, platform, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       CASE WHEN sum(impressions) > 0 THEN sum(clicks)::DOUBLE / sum(impressions)::DOUBLE END AS ctr,
       CASE WHEN sum(impressions) > 0 THEN sum(spend)::DOUBLE / sum(impressions)::DOUBLE * 1000 END AS cpm
FROM rows GROUP BY GROUPING SETS ((platform), (country, platform))
