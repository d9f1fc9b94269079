{{lake_keys}},
{{stored_warehouse}},
-- The rows of lake that the next load takes, the stored rows that it leaves, and its result.
delta AS (
    SELECT lake_keys.* FROM lake_keys JOIN watermarks USING (table_name)
    WHERE etl_timestamp >= coalesce(watermark, etl_timestamp)
),
untouched AS (
    SELECT * FROM stored ANTI JOIN delta USING (table_name, hash_key_ip, hash_key_url)
),
loaded_warehouse AS (
    SELECT * FROM untouched
    UNION ALL
    SELECT DISTINCT * REPLACE (TIMESTAMPTZ '2024-03-08 02:00:00+00' AS etl_timestamp) FROM delta
)
