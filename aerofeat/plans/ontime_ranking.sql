-- Carriers ranked within each year by on-time share, with the share of the year's best.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH valid AS (
  SELECT flight_date, CAST(year(flight_date) AS BIGINT) AS flight_year, origin, dest, unique_carrier,
         arr_delay, distance, crs_elapsed_time
  FROM flight_records
  WHERE arr_delay IS NOT NULL AND flight_date >= DATE '1988-01-01' AND flight_date < DATE '2008-01-01'
),
carrier_sums AS (
  SELECT unique_carrier AS carrier_id, flight_year, count(*) AS n, sum(arr_delay) AS ds,
         count_if(arr_delay > 15) AS late, count_if(arr_delay <= 0) AS ontime
  FROM valid WHERE unique_carrier IS NOT NULL GROUP BY 1, 2
),
carrier_stats AS (
  SELECT carrier_id, flight_year, make_timestamp(flight_year + 1, 1, 1, 0, 0, 0) AS event_timestamp,
         n AS carrier_flights,
         CASE WHEN (n) > 0 THEN (CASE WHEN (ds) < 0 THEN -((2 * abs(CAST(ds AS HUGEINT)) * 100 + (n)) // (2 * (n))) ELSE ((2 * abs(CAST(ds AS HUGEINT)) * 100 + (n)) // (2 * (n))) END)::DOUBLE / 100 END AS carrier_avg_arr_delay,
         CASE WHEN (n) > 0 THEN (CASE WHEN (late) < 0 THEN -((2 * abs(CAST(late AS HUGEINT)) * 10000 + (n)) // (2 * (n))) ELSE ((2 * abs(CAST(late AS HUGEINT)) * 10000 + (n)) // (2 * (n))) END)::DOUBLE / 10000 END AS carrier_delay_rate_15,
         CASE WHEN (n) > 0 THEN (CASE WHEN (ontime) < 0 THEN -((2 * abs(CAST(ontime AS HUGEINT)) * 10000 + (n)) // (2 * (n))) ELSE ((2 * abs(CAST(ontime AS HUGEINT)) * 10000 + (n)) // (2 * (n))) END)::DOUBLE / 10000 END AS carrier_ontime_pct
  FROM carrier_sums
),
leaderboard AS (
  SELECT flight_year AS year, s.carrier_id AS code, coalesce(d.carrier_name, s.carrier_id) AS name,
         carrier_flights AS flights, CASE WHEN carrier_avg_arr_delay IS NULL OR isnan(carrier_avg_arr_delay) THEN NULL ELSE CAST(printf('%.3f', carrier_avg_arr_delay) AS DOUBLE) END AS avg_delay,
         CASE WHEN carrier_delay_rate_15 IS NULL OR isnan(carrier_delay_rate_15) THEN NULL ELSE CAST(printf('%.3f', carrier_delay_rate_15) AS DOUBLE) END AS delay_rate, CASE WHEN carrier_ontime_pct IS NULL OR isnan(carrier_ontime_pct) THEN NULL ELSE CAST(printf('%.3f', carrier_ontime_pct) AS DOUBLE) END AS ontime_pct
  FROM carrier_stats s LEFT JOIN carrier_directory d ON s.carrier_id = d.carrier_id
),
carrier_leaderboard AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY avg_delay ASC NULLS LAST, code) AS INTEGER) AS position
  FROM leaderboard
)
SELECT year, code, name, ontime_pct,
       CAST(row_number() OVER (PARTITION BY year ORDER BY coalesce(ontime_pct, 0) DESC, position) AS INTEGER) AS rank,
       100.0 * coalesce(ontime_pct, 0) / greatest(max(coalesce(ontime_pct, 0)) OVER (PARTITION BY year), 0.01) AS share_of_best
FROM carrier_leaderboard
