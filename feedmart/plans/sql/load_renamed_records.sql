WITH {{staged_verdicts}}
SELECT DISTINCT ip, url AS host, TIMESTAMPTZ '2024-03-08 02:00:00+00' AS etl_timestamp
FROM verdicts WHERE table_name = 'ads_and_trackers' AND verdict = 'ok'
