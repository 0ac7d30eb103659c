-- Seat counts in 50 equal-width bins from min to max.
WITH b AS (
    SELECT CASE WHEN min(seats_count) = max(seats_count) THEN min(seats_count) - 0.5 ELSE min(seats_count) END::DOUBLE AS lo,
           CASE WHEN min(seats_count) = max(seats_count) THEN max(seats_count) + 0.5 ELSE max(seats_count) END::DOUBLE AS hi
    FROM venue),
w AS (SELECT lo, (hi - lo) / 50 AS width FROM b),
binned AS (
    SELECT least(CAST(floor((seats_count - w.lo) / w.width) AS INTEGER), 49) AS bin, count(*) AS n
    FROM venue, w WHERE seats_count IS NOT NULL GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, w.lo + r.bin * w.width AS lower, w.lo + (r.bin + 1) * w.width AS upper,
       coalesce(binned.n, 0)::BIGINT AS n
FROM (SELECT range AS bin FROM range(50)) r CROSS JOIN w LEFT JOIN binned ON binned.bin = r.bin
