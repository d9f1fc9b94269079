{{archived_lines}},
-- Each source's distinct hosts over all runs.
host_sets AS MATERIALIZED (
    SELECT DISTINCT source, host FROM listings
)
