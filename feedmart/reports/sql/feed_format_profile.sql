WITH lines AS (
    SELECT DISTINCT source, run_ts, line_no,
           regexp_replace(coalesce(line, ''), '^[\t-\r\x1c-\x20\x85\p{Z}]+', '') AS text
    FROM feed_lines WHERE status = 200
),
classed AS (
    SELECT source,
           CASE WHEN text = '' THEN 'blank'
                WHEN starts_with(text, '#') OR starts_with(text, '!') THEN 'comment'
                WHEN regexp_matches(text, '\|\|([^|^]+)\^') THEN 'rule'
                ELSE 'plain' END AS class
    FROM lines
)
SELECT source, if(ends_with(source, '.txt'), 'adblock', 'hosts') AS feed_format,
       count(*) FILTER (class = 'blank') AS blank_lines,
       count(*) FILTER (class = 'comment') AS comment_lines,
       count(*) FILTER (class = 'rule') AS rule_lines,
       count(*) FILTER (class = 'plain') AS plain_lines,
       if(ends_with(source, '.txt'), plain_lines > rule_lines, rule_lines > plain_lines) AS mismatch
FROM classed GROUP BY source
