WITH {{resolvable_names}}
SELECT row_number() OVER (ORDER BY name) AS line_no, '0.0.0.0 ' || name AS line FROM live_names
