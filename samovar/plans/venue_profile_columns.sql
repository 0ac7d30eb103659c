-- Type, non-null count and row count of each venue column.
SELECT column_name, data_type, non_null, rows FROM (
    SELECT 'venue_id' AS column_name, 'string' AS data_type, count(venue_id) AS non_null, count(*) AS rows FROM venue
    UNION ALL SELECT 'dataset_id', 'bigint', count(dataset_id), count(*) FROM venue
    UNION ALL SELECT 'name', 'string', count(name), count(*) FROM venue
    UNION ALL SELECT 'type_object', 'string', count(type_object), count(*) FROM venue
    UNION ALL SELECT 'adm_area', 'string', count(adm_area), count(*) FROM venue
    UNION ALL SELECT 'district', 'string', count(district), count(*) FROM venue
    UNION ALL SELECT 'is_net_object', 'string', count(is_net_object), count(*) FROM venue
    UNION ALL SELECT 'operating_company', 'string', count(operating_company), count(*) FROM venue
    UNION ALL SELECT 'longitude_wgs84', 'string', count(longitude_wgs84), count(*) FROM venue
    UNION ALL SELECT 'latitude_wgs84', 'string', count(latitude_wgs84), count(*) FROM venue
    UNION ALL SELECT 'seats_count', 'int', count(seats_count), count(*) FROM venue
    UNION ALL SELECT 'geo_data', 'string', count(geo_data), count(*) FROM venue)
