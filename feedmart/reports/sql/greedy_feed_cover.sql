WITH RECURSIVE {{host_sets}},
listers AS MATERIALIZED (SELECT host, list(source) AS sources FROM host_sets GROUP BY host),
picks(pick, picked, new_hosts) AS (
    SELECT 0, []::VARCHAR[], 0::BIGINT
    UNION ALL
    SELECT pick + 1, list_append(picked, first(source ORDER BY gain DESC, source)), max(gain)
    FROM (
        SELECT pick, picked, source, count(*) AS gain
        FROM (SELECT pick, picked, unnest(sources) AS source
              FROM picks JOIN listers ON NOT list_has_any(sources, picked)
              WHERE pick < 10)
        GROUP BY pick, picked, source)
    GROUP BY pick, picked
)
SELECT pick, picked[-1] AS source, new_hosts,
       (sum(new_hosts) OVER (ORDER BY pick))::BIGINT AS covered_hosts,
       covered_hosts / (SELECT count(*) FROM listers) AS covered_share
FROM picks WHERE pick > 0
