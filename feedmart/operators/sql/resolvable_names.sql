{{normal_forms}},
-- The lake rows whose url a resolver could block, and the names that the latest loads saw.
names AS (
    SELECT * FROM normal_forms
    WHERE length(name) <= 253 AND regexp_full_match(name, '([a-z0-9_-]+\.)+[a-z][a-z0-9-]*')
),
live_names AS (
    SELECT DISTINCT name FROM names n
    WHERE etl_timestamp = (
        SELECT max(etl_timestamp) FROM stored_lake s WHERE s.table_name = n.table_name)
)
