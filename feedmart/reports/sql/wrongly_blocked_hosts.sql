WITH {{archived_lines}},
intents AS (
    SELECT host, source,
           ends_with(source, '.txt') AND regexp_matches(line, '^[ \t]*@@') AS allows,
           ends_with(source, '.txt') AND regexp_matches(line, '^[ \t]*!') AS disables
    FROM listings
)
SELECT host, count(DISTINCT source) FILTER (allows) AS allowing_sources,
       count(DISTINCT source) FILTER (disables) AS disabling_sources,
       count(DISTINCT source) FILTER (NOT allows AND NOT disables) AS blocking_sources,
       if(blocking_sources > 0, 'conflict', 'never_blocked') AS finding
FROM intents GROUP BY host HAVING bool_or(allows OR disables)
