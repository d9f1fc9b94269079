WITH {{stored_lake}},
lake AS (SELECT * FROM stored_lake),
{{lake_keys}}
SELECT table_name, hash_key_ip, hash_key_url, value, max(etl_timestamp) AS etl_timestamp
FROM lake_keys WHERE lake_keys.etl_timestamp IS NOT NULL
GROUP BY ALL
