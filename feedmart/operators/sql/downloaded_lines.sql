-- The lines of the successful downloads for the next run.
raw_lines AS (
    SELECT response_id, source, unnest(string_split(body, chr(10))) AS line
    FROM feed_responses
    WHERE status = 200 AND body IS NOT NULL
),
{{line_tokens}}
