WITH assessed AS (
    SELECT table_name, source, etl_timestamp, inserting_row_count,
           avg(inserting_row_count) OVER recent AS baseline
    FROM lake_audit
    WHERE stage = 'populate_datalake' AND "schema" = 'datalake' AND inserting_row_count > 0
    WINDOW recent AS (PARTITION BY table_name, source ORDER BY etl_timestamp
                      ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent >= 3
)
SELECT *, if(inserting_row_count < baseline, 'drop', 'jump') AS alert
FROM assessed WHERE inserting_row_count < baseline / 2 OR inserting_row_count > baseline * 2
