WITH {{host_sets}},
counted AS (SELECT *, count(*) OVER (PARTITION BY host) AS feeds FROM host_sets)
SELECT source, count(host) AS hosts, count(*) FILTER (feeds = 1) AS unique_hosts,
       unique_hosts / nullif(hosts, 0) AS unique_share
FROM (SELECT DISTINCT source FROM feed_lines) LEFT JOIN counted USING (source)
GROUP BY source
