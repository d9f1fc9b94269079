WITH known AS (
    SELECT * FROM feed_lines
    WHERE status = 200 AND greatest(run_ts, landed_at) <= TIMESTAMPTZ '2024-03-05 03:30:00+00'
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY source)
),
raw_lines AS (SELECT * FROM known WHERE line IS NOT NULL),
{{line_tokens}}
SELECT host, count(DISTINCT source) AS source_count, min(source) AS first_source,
       max(run_ts) AS newest_run
FROM listings GROUP BY host
