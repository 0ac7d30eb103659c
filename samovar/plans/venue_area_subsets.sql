-- Records of five chosen areas, by the district map.
SELECT m.area, v.venue_id, v.dataset_id, v.name, v.type_object, v.district, v.seats_count
FROM (SELECT venue_id, dataset_id, name, type_object, seats_count, regexp_replace(replace(district, 'район', ''), '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS district FROM venue) v
JOIN district_area m ON v.district = m.district
WHERE m.area IN ('Озёрный административный округ', 'Лесной административный округ', 'Речной административный округ',
                 'Посёлковый административный округ', 'Луговой административный округ')
