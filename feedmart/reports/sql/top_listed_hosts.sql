WITH {{archived_lines}},
per_host AS (
    SELECT run_ts, host, count(DISTINCT source) AS source_count FROM listings GROUP BY ALL
),
per_run AS (SELECT run_ts, count(DISTINCT source) AS sources FROM listings GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_ts ORDER BY source_count DESC, host) AS place
    FROM per_host
)
SELECT run_ts, place::INTEGER AS "position", host, source_count,
       source_count / sources AS source_share
FROM ranked JOIN per_run USING (run_ts) WHERE place <= 100
