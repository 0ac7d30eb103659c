-- Clicks on iPhone against Android per campaign, evened out over countries.
WITH scoped AS (
    SELECT DISTINCT * FROM ad_daily
    WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-01-14' AND breakdown_set = 'geo' AND platform IN ('iphone', 'android')
), country AS (
    SELECT campaign_id, upper(trim(country_code)) AS country,
           CAST(coalesce(sum(clicks) FILTER (platform = 'iphone'), 0) AS double) AS a, CAST(coalesce(sum(impressions) FILTER (platform = 'iphone'), 0) AS double) AS n,
           CAST(coalesce(sum(clicks) FILTER (platform = 'android'), 0) AS double) AS b, CAST(coalesce(sum(impressions) FILTER (platform = 'android'), 0) AS double) AS m
    FROM scoped WHERE trim(country_code) <> '' GROUP BY ALL
), total AS (
    SELECT campaign_id, coalesce(sum(a * m / (n + m)) FILTER (n + m > 0), 0) AS r, coalesce(sum(b * n / (n + m)) FILTER (n + m > 0), 0) AS s,
           sum((a + b) * n * m / ((n + m) * (n + m)) - a * b / (n + m)) FILTER (n + m > 0) AS spread,
           sum(a) / nullif(sum(n), 0) / nullif(sum(b) / nullif(sum(m), 0), 0) AS crude_ratio
    FROM country GROUP BY campaign_id
), error AS (
    SELECT *, 1.96 * sqrt(CASE WHEN r * s > 0 AND spread >= 0 THEN spread / (r * s) END) AS e FROM total
)
SELECT campaign_id, r / nullif(s, 0) AS ratio, r / nullif(s, 0) * exp(-e) AS low, r / nullif(s, 0) * exp(e) AS high, crude_ratio
FROM error
