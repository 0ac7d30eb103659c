-- The 50 largest chains among cafes, fast food and restaurants.
SELECT type_object, name, n, rank FROM (
    SELECT type_object, name, count(*)::BIGINT AS n,
           CAST(row_number() OVER (ORDER BY count(*) DESC, type_object ASC, name ASC) AS INTEGER) AS rank
    FROM (SELECT type_object, replace(replace(replace(replace(replace(name, 'КОФЕ ТОЧКА', 'Кофе Точка'), 'Кофе-Точка', 'Кофе Точка'), 'Пицца - Вкусно', 'Пицца Вкусно'), 'шаурма экспресс', 'Шаурма Экспресс'), 'Блинчик&Ко', 'Блинчик и Ко') AS name FROM venue
          WHERE type_object IN ('кафе', 'быстрое питание', 'ресторан') AND is_net_object = 'да' AND name IS NOT NULL)
    GROUP BY type_object, name)
WHERE rank <= 50
