WITH fits AS (
    SELECT table_name, count(*) AS loads, count(DISTINCT inserting_row_count) AS sizes,
           count(DISTINCT execution_time_min) AS times,
           regr_intercept(execution_time_min, inserting_row_count) AS intercept,
           regr_slope(execution_time_min, inserting_row_count) AS slope,
           regr_r2(execution_time_min, inserting_row_count) AS explained
    FROM lake_audit WHERE inserting_row_count > 0 AND isfinite(execution_time_min)
    GROUP BY table_name
)
SELECT table_name, loads, CASE WHEN sizes > 1 THEN intercept END AS intercept_min,
       CASE WHEN sizes > 1 THEN if(times > 1, slope, 0) END AS min_per_record,
       CASE WHEN sizes > 1 AND times > 1 THEN explained END AS r_squared
FROM fits
