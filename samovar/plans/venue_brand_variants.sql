WITH names AS (
    SELECT name AS raw_name, count(*) AS rows,
           regexp_replace(strip_accents(lower(replace(name, '&', 'и'))), '[^\p{L}\p{Nd}]', '', 'g') AS spelling
    FROM venue WHERE name IS NOT NULL GROUP BY name
), variants AS (
    SELECT raw_name, rows, count(*) OVER (PARTITION BY spelling) AS alike,
           first_value(raw_name) OVER (PARTITION BY spelling ORDER BY rows DESC, encode(raw_name)) AS suggested
    FROM names WHERE spelling <> ''
)
SELECT raw_name, rows, suggested FROM variants WHERE alike > 1
