-- Records and percent (2 decimals, ties to even) per type.
SELECT type_object, count(*)::BIGINT AS n,
       round_even(count(*) / sum(count(*)) OVER () * 100 * 100, 0) / 100 AS percent
FROM venue GROUP BY type_object
