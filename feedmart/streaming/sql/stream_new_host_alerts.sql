WITH {{archived_lines}}
SELECT host, run_ts AS first_run, source AS first_source
FROM listings ANTI JOIN dwh_url_mapping ON url = host
QUALIFY row_number() OVER (PARTITION BY host ORDER BY run_ts, source) = 1
