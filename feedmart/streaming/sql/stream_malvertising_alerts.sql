WITH {{archived_lines}},
sightings AS (
    SELECT DISTINCT table_name, host, source, run_ts, epoch_us(landed_at) AS landed
    FROM listings JOIN feed_manifest USING (source)
)
SELECT m.host, m.run_ts, count(DISTINCT m.source) AS malware_sources,
       count(DISTINCT a.source) AS ads_sources
FROM sightings m JOIN sightings a
  ON a.host = m.host AND a.source <> m.source AND abs(a.landed - m.landed) <= 3600000000
WHERE m.table_name = 'malware' AND a.table_name = 'ads_and_trackers'
GROUP BY ALL
