WITH counts(table_name, row_count, filled) AS (
    SELECT 'datalake.ads_and_trackers', count(*),
           MAP {'ip': count(ip), 'url': count(url), 'etl_timestamp': count(etl_timestamp)}
    FROM lake_ads
    UNION ALL
    SELECT 'datalake.malware', count(*),
           MAP {'url': count(url), 'etl_timestamp': count(etl_timestamp)}
    FROM lake_malware
    UNION ALL
    SELECT 'datalake.build_datalake_statistics', count(*),
           MAP {'etl_timestamp': count(etl_timestamp), 'stage': count(stage),
                'schema': count("schema"), 'table_name': count(table_name),
                'source': count(source), 'inserting_row_count': count(inserting_row_count),
                'res_row_count': count(res_row_count),
                'execution_time_min': count(execution_time_min),
                'load_timestamp': count(load_timestamp)}
    FROM lake_audit
    UNION ALL
    SELECT 'dwh.hash_key_ip_mapping', count(*),
           MAP {'hash_key': count(hash_key), 'ip': count(ip),
                'etl_timestamp': count(etl_timestamp)}
    FROM dwh_ip_mapping
    UNION ALL
    SELECT 'dwh.hash_key_url_mapping', count(*),
           MAP {'hash_key': count(hash_key), 'url': count(url),
                'etl_timestamp': count(etl_timestamp)}
    FROM dwh_url_mapping
    UNION ALL
    SELECT 'dwh.ads_and_trackers', count(*),
           MAP {'hash_key_ip': count(hash_key_ip), 'hash_key_url': count(hash_key_url),
                'etl_timestamp': count(etl_timestamp)}
    FROM dwh_ads
    UNION ALL
    SELECT 'dwh.malware', count(*),
           MAP {'hash_key_url': count(hash_key_url), 'etl_timestamp': count(etl_timestamp)}
    FROM dwh_malware
    UNION ALL
    SELECT 'dwh.build_dwh_statistics', count(*),
           MAP {'etl_timestamp': count(etl_timestamp), 'stage': count(stage),
                'schema': count("schema"), 'table_name': count(table_name),
                'res_row_count': count(res_row_count),
                'execution_time_min': count(execution_time_min),
                'load_timestamp': count(load_timestamp)}
    FROM dwh_audit
)
SELECT table_name, unnest(range(1, cardinality(filled)::INTEGER + 1))::INTEGER AS "position",
       unnest(map_keys(filled)) AS column_name, row_count,
       row_count - unnest(map_values(filled)) AS null_count
FROM counts
