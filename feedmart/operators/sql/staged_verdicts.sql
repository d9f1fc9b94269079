-- Each staged record's verdict, and the last value given for ip and for url.
objects AS (
    SELECT record_id, table_name,
           CASE table_name WHEN 'ads_and_trackers' THEN ['ip', 'url']
                           WHEN 'malware' THEN ['url'] END AS expected,
           -- DuckDB also accepts trailing commas, NaN and Infinity, which standard JSON does not.
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'),
                                        '(?i),\s*[}\]]|nan|inf')
                THEN payload END AS object
    FROM staged_records
),
members AS (
    SELECT *, list_reverse(json_keys(object)) AS names,
           list_reverse(json_extract(object, '$.*')) AS contents
    FROM objects
),
fields AS (
    SELECT *, contents[list_position(names, 'ip')] AS ip_json,
           contents[list_position(names, 'url')] AS url_json
    FROM members
),
verdicts AS (
    SELECT record_id, table_name,
           CASE WHEN expected IS NULL THEN 'unknown_table'
                WHEN object IS NULL THEN 'malformed'
                WHEN NOT list_has_all(expected, names) THEN 'extra_field'
                WHEN NOT list_has_all(names, expected) THEN 'missing_field'
                WHEN json_type(ip_json) NOT IN ('VARCHAR', 'NULL')
                  OR json_type(url_json) NOT IN ('VARCHAR', 'NULL') THEN 'wrong_type'
                ELSE 'ok' END AS verdict,
           ip_json ->> '$' AS ip, url_json ->> '$' AS url
    FROM fields
)
