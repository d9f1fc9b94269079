WITH {{stored_lake}},
urls AS (
    SELECT table_name, coalesce(s.url, '') AS url, count(*) AS row_count
    FROM stored_lake s GROUP BY 1, 2
),
assessed AS (
    SELECT table_name, url,
           CASE WHEN name = '' THEN 'empty'
                WHEN regexp_full_match(name, '[0-9]+(\.[0-9]+){3}') THEN 'address'
                WHEN contains(name, '*') THEN 'wildcard'
                WHEN contains(name, '/') THEN 'path'
                WHEN regexp_matches(name, '[^\x00-\x7f]') THEN 'non_ascii'
                WHEN regexp_matches(name, '[^A-Za-z0-9_.-]') THEN 'bad_character'
                WHEN length(name) > 253 THEN 'too_long'
                WHEN NOT contains(name, '.') THEN 'single_label'
                WHEN len([part FOR part IN string_split(name, '.')
                          IF length(part) NOT BETWEEN 1 AND 63
                             OR starts_with(part, '-') OR ends_with(part, '-')]) > 0
                THEN 'bad_label' END AS reason,
           row_count
    FROM (SELECT *, regexp_replace(url, '\.$', '') AS name FROM urls)
)
SELECT * FROM assessed WHERE reason IS NOT NULL
