-- Cleaned venue records: merged brand names, clean district, point from the coordinate strings.
SELECT venue_id, dataset_id, replace(replace(replace(replace(replace(name, 'КОФЕ ТОЧКА', 'Кофе Точка'), 'Кофе-Точка', 'Кофе Точка'), 'Пицца - Вкусно', 'Пицца Вкусно'), 'шаурма экспресс', 'Шаурма Экспресс'), 'Блинчик&Ко', 'Блинчик и Ко') AS name, type_object, adm_area,
       regexp_replace(replace(district, 'район', ''), '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS district, is_net_object, seats_count,
       {'x': CASE WHEN regexp_full_match(trim(longitude_wgs84), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(longitude_wgs84) AS DOUBLE) END,
        'y': CASE WHEN regexp_full_match(trim(latitude_wgs84), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(latitude_wgs84) AS DOUBLE) END} AS point
FROM venue
