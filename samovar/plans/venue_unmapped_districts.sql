-- Cleaned district names that the map lacks, with record counts.
SELECT v.district, count(*)::BIGINT AS venues
FROM (SELECT regexp_replace(replace(district, 'район', ''), '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS district FROM venue) v
WHERE v.district IS NULL OR v.district NOT IN (SELECT district FROM district_area)
GROUP BY v.district
