WITH lake AS (
    SELECT etl_timestamp, count(*) AS feeds,
           count(*) FILTER (inserting_row_count = 0) AS empty_feeds,
           sum(inserting_row_count) AS records,
           sum(execution_time_min) FILTER (isfinite(execution_time_min)) AS spent
    FROM lake_audit WHERE stage = 'populate_datalake' AND "schema" = 'datalake'
    GROUP BY etl_timestamp
),
steps AS (SELECT * FROM dwh_audit WHERE stage = 'populate_dwh' AND "schema" = 'dwh'),
compared AS (
    SELECT *, (SELECT arg_max(e.res_row_count, e.etl_timestamp) FROM steps e
               WHERE e.table_name = s.table_name AND e.etl_timestamp < s.etl_timestamp
                 AND e.res_row_count IS NOT NULL) AS earlier_size
    FROM steps s
),
warehouse AS (
    SELECT etl_timestamp, count(*) AS steps, list(table_name) AS loaded,
           sum(execution_time_min) FILTER (isfinite(execution_time_min)) AS spent,
           count(*) FILTER (res_row_count < earlier_size) AS shrunk
    FROM compared GROUP BY etl_timestamp
)
SELECT etl_timestamp, coalesce(l.feeds, 0) AS feeds, coalesce(l.empty_feeds, 0) AS empty_feeds,
       coalesce(l.records, 0)::BIGINT AS records, coalesce(w.steps, 0) AS warehouse_steps,
       coalesce(l.spent, 0) + coalesce(w.spent, 0) AS total_min,
       coalesce(w.shrunk, 0) AS shrunk_tables,
       coalesce(l.feeds > 0 AND list_has_all(w.loaded, [
           'hash_key_ip_mapping', 'hash_key_url_mapping', 'ads_and_trackers', 'malware']), false)
           AS complete
FROM lake l FULL JOIN warehouse w USING (etl_timestamp)
