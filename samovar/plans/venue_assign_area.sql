-- Every record with its cleaned district and mapped area.
SELECT v.venue_id, v.dataset_id, v.district, m.area, m.area_short
FROM (SELECT venue_id, dataset_id, regexp_replace(replace(district, 'район', ''), '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS district FROM venue) v
LEFT JOIN district_area m ON v.district = m.district
