WITH {{stored_lake}},
lake AS (SELECT * FROM stored_lake),
{{loaded_warehouse}}
SELECT * EXCLUDE (value) FROM untouched WHERE table_name IN ('ads_and_trackers', 'malware')
