-- Outlets and mean seats of chains with two or more outlets.
SELECT replace(replace(replace(replace(replace(name, 'КОФЕ ТОЧКА', 'Кофе Точка'), 'Кофе-Точка', 'Кофе Точка'), 'Пицца - Вкусно', 'Пицца Вкусно'), 'шаурма экспресс', 'Шаурма Экспресс'), 'Блинчик&Ко', 'Блинчик и Ко') AS name, count(*)::BIGINT AS outlets, avg(seats_count) AS mean_seats
FROM venue WHERE is_net_object = 'да' AND name IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
