WITH {{stored_lake}},
lake AS (SELECT * FROM stored_lake),
{{loaded_warehouse}},
lake_only AS (
    SELECT table_name, hash_key_ip, hash_key_url, max(etl_timestamp) AS last_stamp
    FROM lake_keys ANTI JOIN stored USING (table_name, hash_key_ip, hash_key_url)
    GROUP BY ALL
),
findings AS (
    SELECT lake_only.*,
           if(last_stamp >= coalesce(watermark, last_stamp), 'pending', 'missed') AS finding
    FROM lake_only JOIN watermarks USING (table_name)
    UNION ALL
    SELECT table_name, hash_key_ip, hash_key_url, etl_timestamp, 'warehouse_only'
    FROM stored ANTI JOIN lake_keys USING (table_name, hash_key_ip, hash_key_url)
)
SELECT * FROM findings WHERE table_name IN ('ads_and_trackers', 'malware')
