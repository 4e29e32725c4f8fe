-- Flights with a known arrival delay in 1988-2007, with their flight year.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH valid AS (
  SELECT flight_date, CAST(year(flight_date) AS BIGINT) AS flight_year, origin, dest, unique_carrier,
         arr_delay, distance, crs_elapsed_time
  FROM flight_records
  WHERE arr_delay IS NOT NULL AND flight_date >= DATE '1988-01-01' AND flight_date < DATE '2008-01-01'
)
SELECT * FROM valid
