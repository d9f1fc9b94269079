WITH {{stored_lake}},
live AS (
    SELECT table_name, string_split(url, '.') AS octets FROM stored_lake l
    WHERE regexp_full_match(url || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}')
      AND etl_timestamp = (
          SELECT max(etl_timestamp) FROM stored_lake s WHERE s.table_name = l.table_name)
),
numbers AS (
    SELECT CAST(list_sum([TRY_CAST(octets[n] AS BIGINT) << (32 - 8 * n) FOR n IN range(1, 5)])
                AS BIGINT) AS address,
           bool_or(table_name = 'malware') AS is_malware
    FROM live GROUP BY ALL
),
-- Each address with every aligned block around it that is full.
full_blocks AS (
    SELECT * FROM numbers, range(33) sizes(bits)
    QUALIFY count(*) OVER (PARTITION BY bits, address >> bits) = 1::BIGINT << bits
),
largest AS (
    SELECT is_malware, max(bits) AS bits, address >> max(bits) << max(bits) AS first_address
    FROM full_blocks GROUP BY address, is_malware
)
SELECT concat_ws('.', first_address >> 24, (first_address >> 16) & 255,
                 (first_address >> 8) & 255, first_address & 255) || '/' || (32 - bits) AS cidr,
       first_address, count(*) AS addresses, count(*) FILTER (is_malware) AS malware_addresses
FROM largest GROUP BY first_address, bits
