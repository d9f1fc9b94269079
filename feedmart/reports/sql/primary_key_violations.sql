WITH {{stored_lake}}
SELECT table_name, ip, url, count(*) AS row_count,
       url IS NULL OR (ip IS NULL AND table_name = 'ads_and_trackers') AS has_null
FROM stored_lake GROUP BY table_name, ip, url
HAVING row_count > 1 OR has_null
