WITH addresses AS (
    SELECT coalesce(lake_ads.ip, '') AS ip, count(*) AS row_count,
           count(DISTINCT url) AS url_count, max(etl_timestamp) AS last_seen
    FROM lake_ads GROUP BY 1
)
SELECT ip,
       CASE WHEN ip = '' THEN 'missing'
            WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
             AND list_max(TRY_CAST(string_split(ip, '.') AS INTEGER[])) <= 255 THEN 'ipv4'
            WHEN contains(ip, ':') AND regexp_full_match(ip, '[0-9a-fA-F:.]{2,39}') THEN 'ipv6'
            ELSE 'other' END AS shape,
       row_count, url_count, last_seen
FROM addresses
