-- Both lake tables as one.
stored_lake AS (
    SELECT 'ads_and_trackers' AS table_name, ip, url, etl_timestamp FROM lake_ads
    UNION ALL
    SELECT 'malware', NULL, url, etl_timestamp FROM lake_malware
)
