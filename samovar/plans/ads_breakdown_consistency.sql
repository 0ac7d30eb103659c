-- Per day: overall-level totals beside the sums of the geo level, and the gaps.
WITH rows AS (SELECT DISTINCT * FROM ad_daily WHERE breakdown_set IN ('overall', 'geo')),
per_day AS (
    SELECT date,
           sum(impressions) FILTER (WHERE breakdown_set = 'overall')::BIGINT AS overall_impressions,
           sum(impressions) FILTER (WHERE breakdown_set = 'geo')::BIGINT AS geo_impressions,
           sum(clicks) FILTER (WHERE breakdown_set = 'overall')::BIGINT AS overall_clicks,
           sum(clicks) FILTER (WHERE breakdown_set = 'geo')::BIGINT AS geo_clicks,
           CAST(sum(spend) FILTER (WHERE breakdown_set = 'overall') AS DECIMAL(28,2)) AS overall_spend,
           CAST(sum(spend) FILTER (WHERE breakdown_set = 'geo') AS DECIMAL(28,2)) AS geo_spend
    FROM rows GROUP BY date)
SELECT date, overall_impressions, geo_impressions, overall_impressions - geo_impressions AS impressions_gap,
       overall_clicks, geo_clicks, overall_clicks - geo_clicks AS clicks_gap,
       overall_spend, geo_spend, CAST(overall_spend - geo_spend AS DECIMAL(28,2)) AS spend_gap
FROM per_day
