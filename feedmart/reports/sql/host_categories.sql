WITH ads AS (
    SELECT hash_key_url, count(*) AS addresses, max(etl_timestamp) AS etl_timestamp
    FROM dwh_ads GROUP BY hash_key_url
)
SELECT hash_key, url,
       CASE WHEN a.hash_key_url IS NOT NULL AND m.hash_key_url IS NOT NULL THEN 'both'
            WHEN a.hash_key_url IS NOT NULL THEN 'ads_and_trackers'
            WHEN m.hash_key_url IS NOT NULL THEN 'malware'
            ELSE 'none' END AS category,
       coalesce(addresses, 0) AS address_count,
       greatest(a.etl_timestamp, m.etl_timestamp) AS last_loaded
FROM dwh_url_mapping
LEFT JOIN ads a ON a.hash_key_url = hash_key
LEFT JOIN dwh_malware m ON m.hash_key_url = hash_key
