-- Raw names that the brand rules change, with the cleaned name and record count.
SELECT name AS raw_name, replace(replace(replace(replace(replace(name, 'КОФЕ ТОЧКА', 'Кофе Точка'), 'Кофе-Точка', 'Кофе Точка'), 'Пицца - Вкусно', 'Пицца Вкусно'), 'шаурма экспресс', 'Шаурма Экспресс'), 'Блинчик&Ко', 'Блинчик и Ко') AS clean_name, count(*)::BIGINT AS rows
FROM venue WHERE name IS NOT NULL GROUP BY name HAVING replace(replace(replace(replace(replace(name, 'КОФЕ ТОЧКА', 'Кофе Точка'), 'Кофе-Точка', 'Кофе Точка'), 'Пицца - Вкусно', 'Пицца Вкусно'), 'шаурма экспресс', 'Шаурма Экспресс'), 'Блинчик&Ко', 'Блинчик и Ко') <> name
