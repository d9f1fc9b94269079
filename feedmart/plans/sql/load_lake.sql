WITH {{loaded_lake}}
SELECT * FROM loaded_lake
