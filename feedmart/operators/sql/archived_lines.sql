-- The readable lines of successful archived downloads, repeats included.
raw_lines AS (
    SELECT * FROM feed_lines WHERE status = 200 AND line IS NOT NULL
),
{{line_tokens}}
