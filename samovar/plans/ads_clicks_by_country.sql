-- Countries ranked by clicks in the studied period.
WITH rows AS (
    SELECT * REPLACE (upper(trim(country_code)) AS country_code), upper(trim(country_code)) AS country
    FROM (SELECT DISTINCT * FROM ad_daily
          WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-01-14' AND breakdown_set = 'geo')
    WHERE country_code IS NOT NULL),
totals AS (
    SELECT country, CAST(sum(spend) AS DECIMAL(28,2)) AS spend, sum(impressions)::BIGINT AS impressions,
           sum(clicks)::BIGINT AS clicks, avg(cpm) AS cpm_mean,
           CASE WHEN sum(impressions) > 0 THEN sum(clicks)::DOUBLE / sum(impressions)::DOUBLE END AS ctr,
           CASE WHEN sum(impressions) > 0 THEN sum(spend)::DOUBLE / sum(impressions)::DOUBLE * 1000 END AS cpm_weighted
    FROM rows GROUP BY country)
SELECT country, clicks, CAST(rank() OVER (ORDER BY clicks DESC NULLS LAST) AS INTEGER) AS rank FROM totals
