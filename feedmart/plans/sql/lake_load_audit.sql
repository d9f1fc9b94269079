-- The two timing columns are measured, so they are not stated here.
WITH {{loaded_lake}},
firsts AS (
    SELECT table_name, ip, url, min(source_pos) AS source_pos FROM accepted GROUP BY ALL
),
growth AS (
    SELECT table_name, source_pos,
           sum(1 - (SELECT count(*) FROM stored_lake s
                    WHERE s.table_name = f.table_name AND s.ip IS NOT DISTINCT FROM f.ip
                      AND s.url = f.url)) AS added
    FROM firsts f GROUP BY table_name, source_pos
),
counted AS (
    SELECT *,
           (SELECT count(*) FROM accepted a WHERE a.source_pos = f.source_pos) AS parsed,
           (SELECT count(*) FROM stored_lake s WHERE s.table_name = f.table_name)
           + (SELECT sum(added) FROM growth g
              WHERE g.table_name = f.table_name AND g.source_pos <= f.source_pos) AS size
    FROM feeds f
)
SELECT TIMESTAMPTZ '2024-03-08 02:00:00+00' AS etl_timestamp, 'populate_datalake' AS stage,
       'datalake' AS "schema", table_name, source, parsed AS inserting_row_count,
       if(parsed > 0, size, 0)::BIGINT AS res_row_count
FROM counted
