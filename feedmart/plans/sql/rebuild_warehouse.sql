WITH {{stored_lake}},
lake AS (SELECT * FROM stored_lake),
{{lake_keys}}
SELECT DISTINCT * REPLACE (TIMESTAMPTZ '2024-03-08 02:00:00+00' AS etl_timestamp)
FROM lake_keys WHERE lake_keys.etl_timestamp IS NOT NULL
