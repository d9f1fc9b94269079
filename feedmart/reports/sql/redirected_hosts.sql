WITH assessed AS (
    SELECT url, ip, coalesce(ip, '') IN ('', '0.0.0.0', '127.0.0.1', '::', '::1') AS blocks,
           NOT blocks AND regexp_full_match(ip, '[0-9a-fA-F:.]{2,39}') AS redirects
    FROM lake_ads WHERE url <> ''
)
SELECT url, count(DISTINCT ip) FILTER (redirects) AS redirect_count,
       min(ip) FILTER (redirects) AS first_redirect, bool_or(blocks) AS also_blocked,
       EXISTS (SELECT 1 FROM lake_malware m WHERE m.url = assessed.url) AS in_malware
FROM assessed GROUP BY url HAVING redirect_count > 0
