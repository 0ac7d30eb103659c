-- Mean seats by type and chain flag; empty cells are zero.
SELECT type_object,
       coalesce(avg(seats_count) FILTER (WHERE is_net_object = 'да'), 0)::DOUBLE AS mean_chain,
       coalesce(avg(seats_count) FILTER (WHERE is_net_object = 'нет'), 0)::DOUBLE AS mean_independent
FROM venue WHERE is_net_object IS NOT NULL GROUP BY type_object
