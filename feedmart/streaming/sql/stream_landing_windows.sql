WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, landed_at, 'UTC')
           - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           status, epoch_us(landed_at) - epoch_us(run_ts) AS delay
    FROM feed_lines
)
SELECT window_start, count(*) AS row_count, count(*) FILTER (status <> 200) AS failed_rows,
       count(*) FILTER (delay > 86400000000) AS late_rows,
       max(delay) / 1000000 AS max_delay_seconds
FROM windowed GROUP BY window_start
