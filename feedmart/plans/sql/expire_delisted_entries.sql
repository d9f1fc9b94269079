WITH {{stored_lake}},
lake AS (SELECT * FROM stored_lake),
{{lake_keys}},
{{stored_warehouse}},
expired AS (
    SELECT * FROM lake_keys
    WHERE table_name IN ('ads_and_trackers', 'malware')
    QUALIFY max(etl_timestamp) OVER (PARTITION BY table_name, hash_key_ip, hash_key_url)
            < max(etl_timestamp) OVER (PARTITION BY table_name) - INTERVAL 720 HOURS
),
facts AS (SELECT * FROM stored WHERE table_name IN ('ads_and_trackers', 'malware')),
removed AS (SELECT * FROM facts SEMI JOIN expired USING (table_name, hash_key_ip, hash_key_url)),
remaining AS (SELECT * FROM facts ANTI JOIN expired USING (table_name, hash_key_ip, hash_key_url)),
sizes(table_name, rows_before, rows_removed) AS (
    SELECT 'lake_ads', count(*),
           (SELECT count(*) FROM expired WHERE table_name = 'ads_and_trackers')
    FROM lake_ads
    UNION ALL
    SELECT 'lake_malware', count(*), (SELECT count(*) FROM expired WHERE table_name = 'malware')
    FROM lake_malware
    UNION ALL
    SELECT 'dwh_ads', count(*),
           (SELECT count(*) FROM removed WHERE table_name = 'ads_and_trackers')
    FROM dwh_ads
    UNION ALL
    SELECT 'dwh_malware', count(*), (SELECT count(*) FROM removed WHERE table_name = 'malware')
    FROM dwh_malware
    UNION ALL
    SELECT 'dwh_ip_mapping', count(*), count(*) FILTER (hash_key IN (
               SELECT hash_key_ip FROM removed WHERE table_name = 'ads_and_trackers'
               EXCEPT SELECT hash_key_ip FROM remaining))
    FROM dwh_ip_mapping
    UNION ALL
    SELECT 'dwh_url_mapping', count(*), count(*) FILTER (hash_key IN (
               SELECT hash_key_url FROM removed EXCEPT SELECT hash_key_url FROM remaining))
    FROM dwh_url_mapping
)
SELECT *, rows_before - rows_removed AS rows_after FROM sizes
