-- Box statistics over the per-type mean seats, per chain flag.
WITH vals AS (SELECT 'да' AS is_net_object, mean_chain AS v FROM (SELECT type_object,
       coalesce(avg(seats_count) FILTER (WHERE is_net_object = 'да'), 0)::DOUBLE AS mean_chain,
       coalesce(avg(seats_count) FILTER (WHERE is_net_object = 'нет'), 0)::DOUBLE AS mean_independent
FROM venue WHERE is_net_object IS NOT NULL GROUP BY type_object) UNION ALL SELECT 'нет', mean_independent FROM (SELECT type_object,
       coalesce(avg(seats_count) FILTER (WHERE is_net_object = 'да'), 0)::DOUBLE AS mean_chain,
       coalesce(avg(seats_count) FILTER (WHERE is_net_object = 'нет'), 0)::DOUBLE AS mean_independent
FROM venue WHERE is_net_object IS NOT NULL GROUP BY type_object)),
q AS (
    SELECT is_net_object, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, count(*) AS n
    FROM vals GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.is_net_object, f.q1, f.median, f.q3,
       least(f.q1, min(v) FILTER (WHERE v >= f.lo)) AS whisker_low,
       greatest(f.q3, max(v) FILTER (WHERE v <= f.hi)) AS whisker_high,
       count(*) FILTER (WHERE v < f.lo OR v > f.hi)::BIGINT AS outliers,
       f.n::BIGINT AS n
FROM vals JOIN f ON vals.is_net_object IS NOT DISTINCT FROM f.is_net_object
GROUP BY f.is_net_object, f.q1, f.median, f.q3, f.lo, f.hi, f.n
