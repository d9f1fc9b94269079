WITH {{loaded_lake}},
found AS (
    SELECT table_name,
           (SELECT count(*) FROM records r WHERE r.table_name = t.table_name) AS record_count,
           (SELECT count(*) FROM accepted a WHERE a.table_name = t.table_name) AS fitting,
           (SELECT count(*) FROM feed_manifest m
            WHERE m.table_name = t.table_name
              AND source NOT IN (SELECT source FROM feed_responses WHERE status IS NOT NULL)
           ) AS unanswered
    FROM (VALUES ('ads_and_trackers'), ('malware')) t(table_name)
),
gates AS (
    SELECT table_name, record_count, record_count - fitting AS too_long, unanswered,
           record_count = fitting AND unanswered = 0 AS published
    FROM found
),
visible AS (
    SELECT loaded_lake.* FROM loaded_lake JOIN gates USING (table_name) WHERE published
    UNION ALL
    SELECT stored_lake.* FROM stored_lake JOIN gates USING (table_name) WHERE NOT published
)
SELECT gates.*, count(v.table_name) AS row_count,
       count(*) FILTER (etl_timestamp = TIMESTAMPTZ '2024-03-08 02:00:00+00') AS stamped_rows
FROM gates LEFT JOIN visible v ON v.table_name = gates.table_name
GROUP BY ALL
