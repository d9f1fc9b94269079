WITH RECURSIVE {{similar_sources}},
links AS MATERIALIZED (
    SELECT source_a AS source, source_b AS neighbour FROM similar_sources
    UNION ALL
    SELECT source_b, source_a FROM similar_sources
),
reached(source, relative) AS (
    SELECT source, source FROM sizes
    UNION
    SELECT reached.source, neighbour FROM reached JOIN links ON links.source = relative
)
SELECT source, min(relative) AS family, count(*) AS family_size FROM reached GROUP BY source
