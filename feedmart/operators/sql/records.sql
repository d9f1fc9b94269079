-- The records that listings give for each manifest row, and those within the length limits.
records AS (
    SELECT listings.* EXCLUDE (line, tokens, host), source_pos, table_name,
           CASE WHEN table_name = 'malware' THEN NULL
                WHEN len(tokens) = 2 THEN tokens[1] ELSE '' END AS ip,
           CASE WHEN table_name = 'malware' AND len(tokens) = 2 THEN '' ELSE host END AS url
    FROM listings JOIN feed_manifest ON listings.source = feed_manifest.source
    WHERE table_name IN ('ads_and_trackers', 'malware')
),
accepted AS (
    SELECT * REPLACE (left(ip, 20) AS ip, left(url, 255) AS url)
    FROM records
    WHERE coalesce(length(rtrim(records.ip, ' ')), 0) <= 20
      AND length(rtrim(records.url, ' ')) <= 255
),
feeds AS (
    SELECT table_name, source, max(source_pos) AS source_pos
    FROM feed_manifest
    WHERE table_name IN ('ads_and_trackers', 'malware')
    GROUP BY ALL
)
