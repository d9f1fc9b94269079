WITH {{snapshots}},
stretches AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY source, host ORDER BY run_ts) AS stretch
    FROM held JOIN snapshots USING (source, run_ts)
)
SELECT source, host, min(run_ts) AS valid_from, last(next_run ORDER BY run_ts) AS valid_to,
       count(*) AS snapshots
FROM stretches GROUP BY source, host, stretch
