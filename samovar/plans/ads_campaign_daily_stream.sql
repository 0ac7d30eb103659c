SELECT date, campaign_id, breakdown_set, CAST(sum(spend) AS DECIMAL(28, 2)) AS spend,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks
FROM (SELECT DISTINCT * FROM ad_daily)
GROUP BY date, campaign_id, breakdown_set
