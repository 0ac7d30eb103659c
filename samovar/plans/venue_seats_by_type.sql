-- Box statistics of seats per type.
WITH vals AS (SELECT type_object, CAST(seats_count AS DOUBLE) AS v FROM venue WHERE seats_count IS NOT NULL),
q AS (
    SELECT type_object, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, count(*) AS n
    FROM vals GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.type_object, f.q1, f.median, f.q3,
       least(f.q1, min(v) FILTER (WHERE v >= f.lo)) AS whisker_low,
       greatest(f.q3, max(v) FILTER (WHERE v <= f.hi)) AS whisker_high,
       count(*) FILTER (WHERE v < f.lo OR v > f.hi)::BIGINT AS outliers,
       f.n::BIGINT AS n
FROM vals JOIN f ON vals.type_object IS NOT DISTINCT FROM f.type_object
GROUP BY f.type_object, f.q1, f.median, f.q3, f.lo, f.hi, f.n
