WITH {{loaded_lake}},
lake AS (SELECT * FROM loaded_lake),
{{loaded_warehouse}},
run AS (SELECT TIMESTAMPTZ '2024-03-08 02:00:00+00' AS run_ts),
lake_steps AS (
    SELECT etl_timestamp, stage, "schema", table_name, source FROM lake_audit
    UNION
    SELECT (SELECT run_ts FROM run), 'populate_datalake', 'datalake', table_name, source FROM feeds
),
warehouse_steps AS (
    SELECT etl_timestamp, stage, "schema", table_name FROM dwh_audit
    UNION
    SELECT (SELECT run_ts FROM run), 'populate_dwh', 'dwh', table_name FROM watermarks
),
stamps AS (
    SELECT 'datalake.' || table_name AS table_name, etl_timestamp FROM loaded_lake
    UNION ALL
    SELECT 'dwh.' || table_name, etl_timestamp FROM loaded_warehouse
    UNION ALL
    SELECT 'datalake.build_datalake_statistics', etl_timestamp FROM lake_steps
    UNION ALL
    SELECT 'dwh.build_dwh_statistics', etl_timestamp FROM warehouse_steps
)
SELECT table_name, etl_timestamp, count(*) AS row_count FROM stamps GROUP BY ALL
