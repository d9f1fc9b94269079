WITH RECURSIVE {{host_sets}},
risks(pass, source, host, known, risk) AS (
    SELECT 0, source, host, known, known::DOUBLE
    FROM (SELECT *, EXISTS (SELECT 1 FROM lake_malware WHERE url = host) AS known FROM host_sets)
    UNION ALL
    SELECT pass + 1, source, host, known, if(known, 1, avg(source_risk) OVER (PARTITION BY host))
    FROM (SELECT *, avg(risk) OVER (PARTITION BY source) AS source_risk FROM risks WHERE pass < 5)
)
SELECT host, count(*) AS source_count, max(risks.risk) AS risk
FROM risks WHERE pass = 5 AND NOT known GROUP BY host
