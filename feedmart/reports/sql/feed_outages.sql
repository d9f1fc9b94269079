WITH loads AS (
    SELECT *, count(*) FILTER (inserting_row_count <> 0) OVER feed AS successes,
           lead(etl_timestamp) OVER feed AS next_run
    FROM lake_audit
    WHERE stage = 'populate_datalake' AND "schema" = 'datalake' AND inserting_row_count IS NOT NULL
    WINDOW feed AS (PARTITION BY table_name, source ORDER BY etl_timestamp)
)
SELECT table_name, source, min(etl_timestamp) AS first_run, max(etl_timestamp) AS last_run,
       count(*) AS runs, last(next_run ORDER BY etl_timestamp) AS recovered_at
FROM loads WHERE inserting_row_count = 0
GROUP BY table_name, source, successes
