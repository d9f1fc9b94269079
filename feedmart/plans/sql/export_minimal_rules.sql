WITH {{resolvable_names}},
cuts AS (
    SELECT name, labels, unnest(range(1, len(labels))) AS start
    FROM (SELECT name, string_split(name, '.') AS labels FROM live_names)
),
-- Every name belongs to its shortest listed suffix, which may be the name itself.
roots AS (
    SELECT cuts.name, arg_max(suffix.name, start) AS root
    FROM cuts JOIN live_names suffix ON suffix.name = array_to_string(labels[start:], '.')
    GROUP BY cuts.name
)
SELECT '||' || root || '^' AS rule, count(*) - 1 AS covered_names FROM roots GROUP BY root
