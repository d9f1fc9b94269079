-- The rows of raw_lines that hold a record, with its one or two tokens and the host listed.
tokenized AS (
    SELECT *,
           CASE WHEN ends_with(source, '.txt')
                THEN regexp_extract_all(line, '\|\|([^|^]+)\^', 1)[1:1]
                ELSE regexp_extract_all(line, '[^\t-\r\x1c-\x20\x85\p{Z}]+')[1:2]
           END AS tokens
    FROM raw_lines
),
listings AS (
    SELECT *, tokens[-1] AS host
    FROM tokenized
    WHERE len(tokens) > 0 AND (ends_with(source, '.txt') OR NOT starts_with(tokens[1], '#'))
)
