-- Distinct geo rows of 1-14 January 2021, country code normalized.
SELECT date, campaign_id, ad_id, spend, clicks, impressions, platform, upper(trim(country_code)) AS country_code
FROM (SELECT DISTINCT * FROM ad_daily
      WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-01-14' AND breakdown_set = 'geo')
