WITH {{snapshots}},
runs AS (
    SELECT run_ts, lead(run_ts) OVER (ORDER BY run_ts) AS following
    FROM (SELECT DISTINCT run_ts FROM snapshots)
),
-- The merged list after each run: every source counts with its latest snapshot so far.
merged AS (
    SELECT r.run_ts, r.following, host, count(*) AS source_count
    FROM held JOIN snapshots s USING (source, run_ts)
    JOIN runs r ON s.run_ts <= r.run_ts AND r.run_ts < coalesce(s.next_run, 'infinity')
    GROUP BY ALL
),
carried AS (SELECT following AS run_ts, host, source_count FROM merged WHERE following IS NOT NULL)
SELECT run_ts, host, 'added' AS change, source_count
FROM merged ANTI JOIN carried USING (run_ts, host)
UNION ALL
SELECT run_ts, host, 'removed', source_count FROM carried ANTI JOIN merged USING (run_ts, host)
