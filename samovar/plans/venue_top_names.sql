-- The 50 raw names with the most distinct record ids.
SELECT name, ids, rank FROM (
    SELECT name, count(DISTINCT venue_id)::BIGINT AS ids,
           CAST(row_number() OVER (ORDER BY count(DISTINCT venue_id) DESC, name ASC) AS INTEGER) AS rank
    FROM venue WHERE name IS NOT NULL GROUP BY name)
WHERE rank <= 50
