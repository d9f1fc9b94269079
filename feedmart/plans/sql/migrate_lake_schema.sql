WITH {{archived_lines}},
{{records}},
{{stored_lake}},
last_lines AS (
    SELECT table_name, ip, url, source, line
    FROM records JOIN raw_lines USING (source, run_ts, line_no)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY table_name, ip, url ORDER BY run_ts DESC, source_pos DESC, line_no DESC)
)
SELECT s.*, source,
       CASE WHEN s.table_name = 'ads_and_trackers' AND NOT ends_with(source, '.txt')
            -- An underscore stands for the white space characters.
            THEN nullif(regexp_extract(line, replace(
                '(?s)^[_]*[^_]+[_]+[^_]+[_]+#[_]*(.*?)[_]*$', '_', '\t-\r\x1c-\x20\x85\p{Z}'
            ), 1), '')
       END AS comment
FROM stored_lake s LEFT JOIN last_lines l
  ON l.table_name = s.table_name AND l.ip IS NOT DISTINCT FROM s.ip AND l.url = s.url
