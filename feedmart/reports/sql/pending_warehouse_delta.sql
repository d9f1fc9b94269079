WITH {{stored_lake}},
lake AS (SELECT * FROM stored_lake),
{{loaded_warehouse}},
delta_keys AS (
    SELECT DISTINCT table_name, hash_key_ip, hash_key_url FROM delta
),
new_keys AS (
    SELECT * FROM delta_keys ANTI JOIN stored USING (table_name, hash_key_ip, hash_key_url)
)
SELECT table_name, watermark,
       (SELECT count(*) FROM stored t WHERE t.table_name = w.table_name) AS stored_rows,
       (SELECT count(*) FROM delta t WHERE t.table_name = w.table_name) AS delta_rows,
       (SELECT count(*) FROM delta_keys t WHERE t.table_name = w.table_name) AS delta_keys,
       (SELECT count(*) FROM new_keys t WHERE t.table_name = w.table_name) AS new_keys
FROM watermarks w
