WITH downloads AS (
    SELECT regexp_extract(source, '://([^/]*)', 1) AS server, status,
           CASE WHEN finished_at >= started_at
                THEN epoch_us(finished_at) - epoch_us(started_at) END AS micros
    FROM feed_responses
)
SELECT server, count(*) AS downloads, count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
       count(micros) AS timed,
       ((sum(micros) + 300000) // 600000)::DOUBLE / 100 AS total_min,
       ((max(micros) + 300000) // 600000)::DOUBLE / 100 AS longest_min
FROM downloads GROUP BY server
