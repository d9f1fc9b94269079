WITH {{archived_lines}},
{{records}},
fields AS (
    SELECT table_name, source, run_ts, line_no, 'ip' AS field, ip AS value, 20 AS allowed
    FROM records
    UNION
    SELECT table_name, source, run_ts, line_no, 'url', url, 255 FROM records
)
SELECT table_name, source, field, value, length(rtrim(value, ' '))::INTEGER AS value_length,
       count(*) AS line_count, min(run_ts) AS first_run
FROM fields WHERE length(rtrim(value, ' ')) > allowed
GROUP BY ALL
