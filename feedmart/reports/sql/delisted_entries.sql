WITH {{stored_lake}},
entries AS (
    SELECT table_name, coalesce(s.ip, '') AS ip, coalesce(s.url, '') AS url,
           max(etl_timestamp) AS last_seen
    FROM stored_lake s GROUP BY 1, 2, 3
)
SELECT *,
       (SELECT count(DISTINCT etl_timestamp) FROM lake_audit a
        WHERE a.table_name = e.table_name AND inserting_row_count > 0
          AND a.etl_timestamp > e.last_seen) AS missed_runs
FROM entries e
WHERE last_seen < (SELECT max(etl_timestamp) FROM stored_lake s WHERE s.table_name = e.table_name)
