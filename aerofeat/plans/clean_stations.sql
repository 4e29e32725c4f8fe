-- Located weather stations with lost longitude signs repaired.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH clean_stations AS (
  SELECT station_id, latitude AS lat, CASE WHEN longitude > 100 THEN -longitude ELSE longitude END AS lon
  FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT * FROM clean_stations
