WITH {{resolvable_names}},
labelled AS (
    SELECT table_name, name, regexp_extract(name, '[^.]+$') AS last_one,
           regexp_extract(name, '[^.]+\.[^.]+$') AS last_two
    FROM names
)
SELECT coalesce(last_one, '') AS tld, coalesce(last_two, '') AS domain,
       count(DISTINCT name) FILTER (table_name = 'ads_and_trackers') AS ads_names,
       count(DISTINCT name) FILTER (table_name = 'malware') AS malware_names,
       count(DISTINCT name) AS all_names
FROM labelled GROUP BY ROLLUP (last_one, last_two)
