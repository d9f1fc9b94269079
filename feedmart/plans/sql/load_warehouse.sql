WITH {{stored_lake}},
lake AS (SELECT * FROM stored_lake),
{{loaded_warehouse}}
SELECT * FROM loaded_warehouse
