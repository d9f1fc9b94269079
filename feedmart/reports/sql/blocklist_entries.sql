SELECT 'ads_and_trackers' AS table_name, hash_key_ip, hash_key_url, ip, url,
       i.hash_key IS NOT NULL AND u.hash_key IS NOT NULL AS resolved, f.etl_timestamp
FROM dwh_ads f
LEFT JOIN dwh_ip_mapping i ON i.hash_key = hash_key_ip
LEFT JOIN dwh_url_mapping u ON u.hash_key = hash_key_url
UNION ALL
SELECT 'malware', '', hash_key_url, NULL, url, u.hash_key IS NOT NULL, f.etl_timestamp
FROM dwh_malware f LEFT JOIN dwh_url_mapping u ON u.hash_key = hash_key_url
