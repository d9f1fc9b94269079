WITH {{downloaded_lines}},
parsed AS (
    SELECT if(len(tokens) = 1, host, '') AS url
    FROM listings JOIN feed_manifest USING (source)
    WHERE table_name = 'phishing'
),
keyed AS (
    SELECT DISTINCT md5(left(p.url, 255))::UUID::VARCHAR AS hash_key_url,
           nullif(left(p.url, 255), '') AS url
    FROM parsed p WHERE length(rtrim(p.url, ' ')) <= 255
)
SELECT *, TIMESTAMPTZ '2024-03-08 02:00:00+00' AS etl_timestamp,
       hash_key_url IN (SELECT hash_key FROM dwh_url_mapping) AS was_known
FROM keyed
