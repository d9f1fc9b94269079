-- What every row of lake gives to each warehouse table, with the lake's stamp.
hashed AS (
    SELECT *, md5(coalesce(ip, ''))::UUID::VARCHAR AS ip_key,
           md5(coalesce(url, ''))::UUID::VARCHAR AS url_key
    FROM lake
),
lake_keys AS (
    SELECT 'hash_key_ip_mapping' AS table_name, ip_key AS hash_key_ip, '' AS hash_key_url,
           nullif(ip, '') AS value, etl_timestamp
    FROM hashed WHERE hashed.table_name = 'ads_and_trackers'
    UNION ALL
    SELECT 'hash_key_url_mapping', '', url_key, nullif(url, ''), etl_timestamp FROM hashed
    UNION ALL
    SELECT table_name, if(table_name = 'malware', '', ip_key), url_key, NULL, etl_timestamp
    FROM hashed
)
