-- Directory airports that appear as a flight origin, with coordinates, name and city.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH airport_locations AS (
  SELECT iata AS airport_id, latitude AS lat, longitude AS lon, name, city
  FROM airport_directory
  WHERE length(iata) = 3 AND iata <> '\N'
    AND iata IN (SELECT origin FROM flight_records WHERE origin IS NOT NULL)
)
SELECT * FROM airport_locations
