{{downloaded_lines}},
{{records}},
{{stored_lake}},
-- The lake after the run. Only malware records have a null ip, so a stored null matches no other.
loaded_lake AS (
    SELECT * FROM stored_lake s
    WHERE NOT EXISTS (
        SELECT 1 FROM accepted a
        WHERE a.table_name = s.table_name AND a.ip IS NOT DISTINCT FROM s.ip AND a.url = s.url)
    UNION ALL
    SELECT DISTINCT table_name, ip, url, TIMESTAMPTZ '2024-03-08 02:00:00+00' FROM accepted
)
