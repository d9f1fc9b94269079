WITH {{loaded_lake}},
unknown AS (
    SELECT DISTINCT table_name, source, ip, url FROM accepted a ANTI JOIN stored_lake s
      ON a.table_name = s.table_name AND a.ip IS NOT DISTINCT FROM s.ip AND a.url = s.url
),
durations AS (
    SELECT source, epoch_us(finished_at) - epoch_us(started_at) AS micros FROM feed_responses
)
SELECT table_name, source,
       (SELECT count(*) FROM accepted a WHERE a.source_pos = f.source_pos) AS records,
       (SELECT count(*) FROM unknown u
        WHERE u.table_name = f.table_name AND u.source = f.source) AS new_records,
       (SELECT coalesce(sum(micros), 0) / 6e7 FROM durations d
        WHERE d.source = f.source AND micros >= 0) AS download_min
FROM feeds f
