WITH {{archived_lines}},
{{records}}
SELECT DISTINCT source_pos, run_ts, line_no, table_name, source, ip, url FROM records
