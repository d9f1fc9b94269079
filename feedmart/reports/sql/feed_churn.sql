WITH {{snapshots}},
current_hosts AS (SELECT * FROM held),
previous_hosts AS (
    SELECT s.source, s.run_ts, host
    FROM snapshots s JOIN held h ON h.source = s.source AND h.run_ts = s.previous_run
),
changes AS (
    SELECT source, run_ts, count(c.host) AS hosts, count(*) FILTER (p.host IS NULL) AS added,
           count(*) FILTER (c.host IS NULL) AS removed
    FROM current_hosts c FULL JOIN previous_hosts p USING (source, run_ts, host)
    GROUP BY ALL
)
SELECT source, run_ts, previous_run, coalesce(c.hosts, 0) AS hosts,
       coalesce(c.added, 0) AS added, coalesce(c.removed, 0) AS removed
FROM snapshots LEFT JOIN changes c USING (source, run_ts)
