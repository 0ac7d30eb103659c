-- Records and percent (1 decimal, ties to even) per chain flag.
SELECT is_net_object, count(*)::BIGINT AS n,
       round_even(count(*) / sum(count(*)) OVER () * 100 * 10, 0) / 10 AS percent
FROM venue WHERE is_net_object IS NOT NULL GROUP BY is_net_object
