{{stored_lake}},
-- Each url with ASCII letters lower-cased and one trailing dot removed.
normal_forms AS (
    SELECT *, translate(regexp_replace(url, '\.$', ''),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM stored_lake WHERE url IS NOT NULL
)
