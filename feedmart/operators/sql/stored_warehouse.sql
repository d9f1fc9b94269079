-- The four warehouse tables as one, and the watermark of each.
stored AS (
    SELECT 'hash_key_ip_mapping' AS table_name, hash_key AS hash_key_ip, '' AS hash_key_url,
           ip AS value, etl_timestamp
    FROM dwh_ip_mapping
    UNION ALL
    SELECT 'hash_key_url_mapping', '', hash_key, url, etl_timestamp FROM dwh_url_mapping
    UNION ALL
    SELECT 'ads_and_trackers', hash_key_ip, hash_key_url, NULL, etl_timestamp FROM dwh_ads
    UNION ALL
    SELECT 'malware', '', hash_key_url, NULL, etl_timestamp FROM dwh_malware
),
watermarks AS (
    SELECT table_name, max(etl_timestamp) AS watermark
    FROM (VALUES ('hash_key_ip_mapping'), ('hash_key_url_mapping'), ('ads_and_trackers'),
                 ('malware')) targets(table_name)
    LEFT JOIN stored USING (table_name)
    GROUP BY table_name
)
