-- Distinct rows of the daily ad export.
SELECT DISTINCT * FROM ad_daily
