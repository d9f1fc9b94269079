WITH {{downloaded_lines}},
{{records}}
SELECT DISTINCT table_name,
       coalesce(md5(a.ip)::UUID::VARCHAR, '') AS hash_key_ip,
       md5(a.url)::UUID::VARCHAR AS hash_key_url,
       nullif(a.ip, '') AS ip, nullif(a.url, '') AS url,
       TIMESTAMPTZ '2024-03-08 02:00:00+00' AS etl_timestamp
FROM accepted a
