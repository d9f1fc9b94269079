WITH {{stored_lake}},
lake AS (SELECT * FROM stored_lake),
{{loaded_warehouse}}
SELECT hash_key_url, etl_timestamp FROM loaded_warehouse WHERE table_name = 'malware'
