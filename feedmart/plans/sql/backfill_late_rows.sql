WITH {{stored_lake}},
lake AS (SELECT * FROM stored_lake),
{{loaded_warehouse}}
SELECT DISTINCT table_name, hash_key_ip, hash_key_url, value, watermark AS etl_timestamp
FROM lake_keys
ANTI JOIN stored USING (table_name, hash_key_ip, hash_key_url)
ANTI JOIN delta USING (table_name, hash_key_ip, hash_key_url)
JOIN watermarks USING (table_name)
WHERE watermark IS NOT NULL
