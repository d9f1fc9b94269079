WITH allowed AS (
    SELECT DISTINCT regexp_extract(line, '^@@\|\|([^|^]+)\^', 1) AS host
    FROM feed_lines
    WHERE status = 200 AND ends_with(source, '.txt') AND regexp_matches(line, '^@@\|\|([^|^]+)\^')
)
SELECT 'datalake' AS layer, ip AS ip_or_key, url AS url_or_key, etl_timestamp
FROM lake_ads ANTI JOIN allowed ON url = host
UNION ALL
SELECT 'dwh', hash_key_ip, hash_key_url, etl_timestamp
FROM dwh_ads ANTI JOIN allowed ON hash_key_url = md5(host)::UUID::VARCHAR
