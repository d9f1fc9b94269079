WITH {{archived_lines}},
{{records}},
-- Watermarks are inclusive, so what a run held is restamped by the run after it.
runs AS (
    SELECT run_ts, coalesce(lead(run_ts) OVER (ORDER BY run_ts), run_ts) AS restamped
    FROM (SELECT DISTINCT run_ts FROM feed_lines)
)
SELECT table_name, coalesce(a.ip, '') AS ip, url, max(run_ts) AS lake_ts,
       max(restamped) AS fact_ts,
       max(max(restamped)) OVER (PARTITION BY url) AS url_ts,
       CASE WHEN a.ip IS NOT NULL THEN max(max(restamped)) OVER (PARTITION BY a.ip) END AS ip_ts
FROM accepted a JOIN runs USING (run_ts)
GROUP BY table_name, a.ip, url
