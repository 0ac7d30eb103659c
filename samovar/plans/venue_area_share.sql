-- Records and unrounded percent per stated area, with the area's short name.
SELECT v.adm_area, s.short_name, v.n, v.n / sum(v.n) OVER () * 100 AS percent
FROM (SELECT adm_area, count(*)::BIGINT AS n FROM venue WHERE adm_area IS NOT NULL GROUP BY adm_area) v
LEFT JOIN (SELECT area, max(area_short) AS short_name FROM district_area GROUP BY area) s ON s.area = v.adm_area
