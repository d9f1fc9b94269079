WITH {{stored_lake}},
lake AS (SELECT * FROM stored_lake),
{{loaded_warehouse}}
SELECT hash_key_ip AS hash_key, value AS ip, etl_timestamp
FROM loaded_warehouse WHERE table_name = 'hash_key_ip_mapping'
