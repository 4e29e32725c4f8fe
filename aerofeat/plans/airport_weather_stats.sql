-- Yearly climate per airport from its nearest reporting station.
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
),
climate_sums AS (
  SELECT station_id, CAST(year(obs_date) AS BIGINT) AS flight_year,
         sum(CASE WHEN element = 'TMAX' THEN data_value END) AS tmax_s, count(CASE WHEN element = 'TMAX' THEN data_value END) AS tmax_n,
         sum(CASE WHEN element = 'TMIN' THEN data_value END) AS tmin_s, count(CASE WHEN element = 'TMIN' THEN data_value END) AS tmin_n,
         sum(CASE WHEN element = 'AWND' THEN data_value END) AS wind_s, count(CASE WHEN element = 'AWND' THEN data_value END) AS wind_n,
         sum(CASE WHEN element = 'PRCP' THEN data_value END) AS prcp_s, sum(CASE WHEN element = 'SNOW' THEN data_value END) AS snow_s,
         count_if(element = 'PRCP' AND data_value > 0) AS precip_days,
         count_if(element = 'SNOW' AND data_value > 0) AS snow_days,
         count_if(element = 'WT01') AS fog_days, count_if(element = 'WT03') AS thunder_days
  FROM matched_readings GROUP BY 1, 2
),
station_year_climate AS (
  SELECT station_id, flight_year,
         CASE WHEN (tmax_n) > 0 THEN (CASE WHEN (tmax_s) < 0 THEN -((2 * abs(CAST(tmax_s AS HUGEINT)) * 100 + (tmax_n) * 10) // (2 * (tmax_n) * 10)) ELSE ((2 * abs(CAST(tmax_s AS HUGEINT)) * 100 + (tmax_n) * 10) // (2 * (tmax_n) * 10)) END)::DOUBLE / 100 END AS wx_avg_tmax_c,
         CASE WHEN (tmin_n) > 0 THEN (CASE WHEN (tmin_s) < 0 THEN -((2 * abs(CAST(tmin_s AS HUGEINT)) * 100 + (tmin_n) * 10) // (2 * (tmin_n) * 10)) ELSE ((2 * abs(CAST(tmin_s AS HUGEINT)) * 100 + (tmin_n) * 10) // (2 * (tmin_n) * 10)) END)::DOUBLE / 100 END AS wx_avg_tmin_c,
         CAST(coalesce(prcp_s, 0) AS DOUBLE) / 10.0 AS wx_total_precip_mm,
         precip_days AS wx_precip_days,
         CAST(coalesce(snow_s, 0) AS DOUBLE) AS wx_total_snow_mm,
         snow_days AS wx_snow_days,
         CASE WHEN (wind_n) > 0 THEN (CASE WHEN (wind_s) < 0 THEN -((2 * abs(CAST(wind_s AS HUGEINT)) * 100 + (wind_n) * 10) // (2 * (wind_n) * 10)) ELSE ((2 * abs(CAST(wind_s AS HUGEINT)) * 100 + (wind_n) * 10) // (2 * (wind_n) * 10)) END)::DOUBLE / 100 END AS wx_avg_wind_ms,
         fog_days AS wx_fog_days, thunder_days AS wx_thunder_days
  FROM climate_sums
),
airport_weather_stats AS (
  SELECT m.airport_id, c.flight_year, make_timestamp(c.flight_year + 1, 1, 1, 0, 0, 0) AS event_timestamp,
         c.wx_avg_tmax_c, c.wx_avg_tmin_c, c.wx_total_precip_mm, c.wx_precip_days, c.wx_total_snow_mm, c.wx_snow_days, c.wx_avg_wind_ms, c.wx_fog_days, c.wx_thunder_days
  FROM station_year_climate c JOIN nearest_station_match m ON c.station_id = m.station_id
)
SELECT * FROM airport_weather_stats
