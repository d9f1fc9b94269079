WITH {{archived_lines}},
{{records}},
{{stored_lake}},
firsts AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY table_name, ip, url ORDER BY run_ts, source_pos) = 1
),
growth AS (
    SELECT table_name, run_ts, source_pos,
           sum(1 - (SELECT count(*) FROM stored_lake s
                    WHERE s.table_name = f.table_name AND s.ip IS NOT DISTINCT FROM f.ip
                      AND s.url = f.url)) AS added
    FROM firsts f GROUP BY table_name, run_ts, source_pos
),
steps AS (
    SELECT *, unnest((SELECT list(DISTINCT run_ts) FROM feed_lines)) AS run_ts FROM feeds
),
counted AS (
    SELECT *,
           (SELECT count(DISTINCT line_no) FROM accepted a
            WHERE a.source_pos = f.source_pos AND a.run_ts = f.run_ts) AS parsed,
           (SELECT count(*) FROM stored_lake s WHERE s.table_name = f.table_name)
           + (SELECT sum(added) FROM growth g
              WHERE g.table_name = f.table_name
                AND (g.run_ts < f.run_ts OR g.run_ts = f.run_ts AND g.source_pos <= f.source_pos)
             ) AS size
    FROM steps f
),
fresh AS (
    SELECT run_ts AS etl_timestamp, 'populate_datalake' AS stage, 'datalake' AS "schema",
           table_name, source, parsed AS inserting_row_count,
           if(parsed > 0, size, 0)::BIGINT AS res_row_count
    FROM counted
)
SELECT * FROM fresh
UNION ALL
SELECT * EXCLUDE (execution_time_min, load_timestamp)
FROM lake_audit ANTI JOIN fresh USING (etl_timestamp, stage, "schema", table_name, source)
