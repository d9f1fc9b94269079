SELECT 'ads_and_trackers' AS table_name, 'hash_key_ip' AS key_column, hash_key_ip AS hash_key,
       count(*) AS fact_rows
FROM dwh_ads ANTI JOIN dwh_ip_mapping m ON m.hash_key = hash_key_ip GROUP BY hash_key_ip
UNION ALL
SELECT 'ads_and_trackers', 'hash_key_url', hash_key_url, count(*)
FROM dwh_ads ANTI JOIN dwh_url_mapping m ON m.hash_key = hash_key_url GROUP BY hash_key_url
UNION ALL
SELECT 'malware', 'hash_key_url', hash_key_url, count(*)
FROM dwh_malware ANTI JOIN dwh_url_mapping m ON m.hash_key = hash_key_url GROUP BY hash_key_url
