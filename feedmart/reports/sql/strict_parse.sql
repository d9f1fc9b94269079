WITH lines AS (
    SELECT source, unnest(string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10))) AS line
    FROM feed_responses WHERE status = 200
),
rules AS (
    SELECT source, regexp_extract(line, '^[\t-\r\x1c-\x20\x85\p{Z}]*\|\|([^|^]+)\^', 1) AS url
    FROM lines WHERE ends_with(source, '.txt')
),
hosts AS (
    SELECT source,
           regexp_extract_all(split_part(line, '#', 1), '[^\t-\r\x1c-\x20\x85\p{Z}]+') AS tokens
    FROM lines WHERE NOT ends_with(source, '.txt')
)
SELECT source, '' AS ip, url FROM rules WHERE url <> ''
UNION
SELECT source, '', tokens[1] FROM hosts WHERE len(tokens) = 1
UNION
SELECT source, tokens[1], unnest(tokens[2:]) FROM hosts
WHERE regexp_full_match(tokens[1], '[0-9a-fA-F:.]{2,39}')
