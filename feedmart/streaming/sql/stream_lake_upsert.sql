WITH {{archived_lines}},
{{records}},
{{stored_lake}},
arrived AS (SELECT table_name, ip, url, max(run_ts) AS run_ts FROM accepted GROUP BY ALL)
SELECT a.table_name, a.ip, a.url, greatest(max(run_ts), max(s.etl_timestamp)) AS etl_timestamp
FROM arrived a LEFT JOIN stored_lake s
  ON a.table_name = s.table_name AND a.ip IS NOT DISTINCT FROM s.ip AND a.url = s.url
GROUP BY ALL
UNION ALL
SELECT * FROM stored_lake s ANTI JOIN arrived a
  ON a.table_name = s.table_name AND a.ip IS NOT DISTINCT FROM s.ip AND a.url = s.url
