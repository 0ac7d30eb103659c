-- Campaigns placed by CTR and CPM against the median campaign.
WITH rows AS (
    SELECT * REPLACE (upper(trim(country_code)) AS country_code), upper(trim(country_code)) AS country
    FROM (SELECT DISTINCT * FROM ad_daily
          WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-01-14' AND breakdown_set = 'geo')
    WHERE country_code IS NOT NULL),
per AS (
    SELECT campaign_id, CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
           CASE WHEN sum(impressions) > 0 THEN sum(clicks)::DOUBLE / sum(impressions)::DOUBLE END AS ctr,
           CASE WHEN sum(impressions) > 0 THEN sum(spend)::DOUBLE / sum(impressions)::DOUBLE * 1000 END AS cpm
    FROM rows GROUP BY campaign_id),
cuts AS (SELECT quantile_cont(ctr, 0.5) AS ctr_cut, quantile_cont(cpm, 0.5) AS cpm_cut FROM per)
SELECT campaign_id, spend, ctr, cpm, ctr_cut, cpm_cut,
       CASE WHEN ctr > ctr_cut AND cpm < cpm_cut THEN 'grow'
            WHEN ctr < ctr_cut AND cpm > cpm_cut THEN 'review' ELSE 'other' END AS quadrant
FROM per, cuts
