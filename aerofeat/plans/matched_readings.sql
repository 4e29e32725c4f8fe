-- Quality readings of stations matched to some airport.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH airport_locations AS (
  SELECT iata AS airport_id, latitude AS lat, longitude AS lon, name, city
  FROM airport_directory
  WHERE length(iata) = 3 AND iata <> '\N'
    AND iata IN (SELECT origin FROM flight_records WHERE origin IS NOT NULL)
),
clean_stations AS (
  SELECT station_id, latitude AS lat, CASE WHEN longitude > 100 THEN -longitude ELSE longitude END AS lon
  FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
reporting_stations AS (
  SELECT station_id, lat, lon FROM clean_stations
  WHERE starts_with(station_id, 'US')
    AND station_id IN (SELECT station_id FROM weather_readings WHERE element = 'TMAX')
),
station_pair_distances AS (
  SELECT a.airport_id, s.station_id, 2 * 6371.0 * asin(least(sqrt(pow(sin(radians(s.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - a.lon) / 2), 2)), 1.0)) AS dist_km
  FROM airport_locations a CROSS JOIN reporting_stations s
),
nearest_ranked AS (
  SELECT airport_id, station_id, dist_km,
         row_number() OVER (PARTITION BY airport_id ORDER BY dist_km, station_id) AS rn
  FROM station_pair_distances
),
nearest_station_match AS (
  SELECT airport_id, station_id, dist_km FROM nearest_ranked WHERE rn = 1 AND dist_km <= 25.0
),
quality_readings AS (
  SELECT station_id, obs_date, element, data_value FROM weather_readings
  WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'AWND', 'WT01', 'WT03')
    AND coalesce(q_flag, '') = ''
    AND obs_date >= DATE '1988-01-01' AND obs_date < DATE '2008-01-01'
),
matched_readings AS (
  SELECT * FROM quality_readings WHERE station_id IN (SELECT station_id FROM nearest_station_match)
)
SELECT * FROM matched_readings
