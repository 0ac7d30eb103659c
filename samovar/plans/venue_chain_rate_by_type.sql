-- Named records, chain records and chain percent per type.
SELECT type_object, count(name)::BIGINT AS all_count,
       count(*) FILTER (WHERE is_net_object = 'да')::BIGINT AS chain_count,
       CASE WHEN count(name) > 0 THEN
           round_even(CAST(count(*) FILTER (WHERE is_net_object = 'да') AS DOUBLE) / count(name) * 100 * 100, 0) / 100 END AS percent
FROM venue GROUP BY type_object
