{{archived_lines}},
-- Each source's successful downloads in order, and the distinct hosts of each.
snapshots AS (
    SELECT *, row_number() OVER runs AS snapshot_no, lag(run_ts) OVER runs AS previous_run,
           lead(run_ts) OVER runs AS next_run
    FROM (SELECT DISTINCT source, run_ts FROM feed_lines WHERE status = 200)
    WINDOW runs AS (PARTITION BY source ORDER BY run_ts)
),
held AS (
    SELECT DISTINCT source, run_ts, host FROM listings
)
