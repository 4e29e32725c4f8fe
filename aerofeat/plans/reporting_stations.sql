-- Located US stations that ever reported a daily maximum temperature.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH clean_stations AS (
  SELECT station_id, latitude AS lat, CASE WHEN longitude > 100 THEN -longitude ELSE longitude END AS lon
  FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
reporting_stations AS (
  SELECT station_id, lat, lon FROM clean_stations
  WHERE starts_with(station_id, 'US')
    AND station_id IN (SELECT station_id FROM weather_readings WHERE element = 'TMAX')
)
SELECT * FROM reporting_stations
