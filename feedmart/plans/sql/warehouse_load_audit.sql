-- The two timing columns are measured, so they are not stated here.
WITH {{stored_lake}},
lake AS (SELECT * FROM stored_lake),
{{loaded_warehouse}}
SELECT TIMESTAMPTZ '2024-03-08 02:00:00+00' AS etl_timestamp, 'populate_dwh' AS stage,
       'dwh' AS "schema", table_name,
       (SELECT count(*) FROM loaded_warehouse l WHERE l.table_name = w.table_name) AS res_row_count
FROM watermarks w
