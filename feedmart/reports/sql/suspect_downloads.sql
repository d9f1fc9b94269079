WITH downloaded AS (
    WITH {{downloaded_lines}}
    SELECT DISTINCT response_id, host FROM listings
),
archived AS (
    WITH {{snapshots}}
    SELECT source, host FROM held JOIN snapshots USING (source, run_ts) WHERE next_run IS NULL
),
sizes AS (SELECT source, count(*) AS previous_hosts FROM archived GROUP BY source),
compared AS (
    SELECT r.response_id, r.source, previous_hosts, count(d.host) AS hosts,
           count(a.host) AS kept_hosts
    FROM feed_responses r
    JOIN sizes ON sizes.source = r.source
    LEFT JOIN downloaded d ON d.response_id = r.response_id
    LEFT JOIN archived a ON a.source = r.source AND a.host = d.host
    WHERE status = 200
    GROUP BY ALL
)
SELECT *, CASE WHEN hosts = 0 THEN 'emptied'
               WHEN 2 * hosts < previous_hosts THEN 'shrunk'
               WHEN hosts > 2 * previous_hosts THEN 'swollen'
               WHEN 2 * kept_hosts < previous_hosts THEN 'replaced' END AS finding
FROM compared WHERE finding IS NOT NULL
