WITH problems AS (
    SELECT source, 'unknown_table' AS problem FROM feed_manifest
    WHERE table_name NOT IN ('ads_and_trackers', 'malware')
    UNION
    SELECT source, 'listed_twice' FROM feed_manifest
    GROUP BY source, table_name HAVING count(*) > 1
    UNION
    SELECT source, 'several_tables' FROM feed_manifest
    GROUP BY source HAVING count(DISTINCT table_name) > 1
    UNION
    SELECT source, 'no_answer' FROM feed_manifest
    WHERE source NOT IN (SELECT source FROM feed_responses WHERE status IS NOT NULL)
    UNION
    SELECT source, 'failed' FROM feed_manifest
    WHERE source IN (SELECT source FROM feed_responses WHERE status IS NOT NULL)
      AND source NOT IN (SELECT source FROM feed_responses WHERE status = 200)
    UNION
    SELECT source, 'unlisted' FROM feed_responses ANTI JOIN feed_manifest USING (source)
)
SELECT source, problem,
       (SELECT count(*) FROM feed_manifest m WHERE m.source = p.source) AS manifest_rows,
       (SELECT count(*) FROM feed_responses r WHERE r.source = p.source) AS response_rows
FROM problems p
