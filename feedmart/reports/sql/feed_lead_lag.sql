WITH {{archived_lines}},
firsts AS (SELECT host, source, min(run_ts) AS listed FROM listings GROUP BY ALL),
debuts AS (
    SELECT host, min(listed) AS debut FROM firsts GROUP BY host
    HAVING count(*) > 1 AND min(listed) > (SELECT min(run_ts) FROM feed_lines)
)
SELECT source, count(*) AS new_hosts, count(*) FILTER (listed = debut) AS led_hosts,
       avg(epoch_us(listed) - epoch_us(debut)) / 3600000000 AS mean_lag_hours
FROM firsts JOIN debuts USING (host) GROUP BY source
