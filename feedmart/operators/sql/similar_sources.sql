{{host_sets}},
-- The pairs of sources that share at least half of their combined hosts.
sizes AS (
    SELECT source, count(*) AS hosts FROM host_sets GROUP BY source
),
shared AS (
    SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared_hosts
    FROM host_sets a JOIN host_sets b ON a.host = b.host AND a.source < b.source
    GROUP BY ALL
),
similar_sources AS MATERIALIZED (
    SELECT source_a, source_b, a.hosts AS hosts_a, b.hosts AS hosts_b, shared_hosts,
           shared_hosts / (a.hosts + b.hosts - shared_hosts) AS similarity
    FROM shared JOIN sizes a ON a.source = source_a JOIN sizes b ON b.source = source_b
    WHERE 2 * shared_hosts >= a.hosts + b.hosts - shared_hosts
)
