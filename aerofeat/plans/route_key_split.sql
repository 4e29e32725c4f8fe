-- Origin and destination codes recovered from route keys.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH valid AS (
  SELECT flight_date, CAST(year(flight_date) AS BIGINT) AS flight_year, origin, dest, unique_carrier,
         arr_delay, distance, crs_elapsed_time
  FROM flight_records
  WHERE arr_delay IS NOT NULL AND flight_date >= DATE '1988-01-01' AND flight_date < DATE '2008-01-01'
),
route_sums AS (
  SELECT origin || '-' || dest AS route_id, count(*) AS n, sum(arr_delay) AS ds, count_if(arr_delay > 15) AS late,
         sum(distance) AS dis, count(distance) AS dn
  FROM valid WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY 1
),
route_stats AS (
  SELECT route_id, TIMESTAMP '1988-01-01 00:00:00' AS event_timestamp, n AS route_flights,
         CASE WHEN (n) > 0 THEN (CASE WHEN (ds) < 0 THEN -((2 * abs(CAST(ds AS HUGEINT)) * 100 + (n)) // (2 * (n))) ELSE ((2 * abs(CAST(ds AS HUGEINT)) * 100 + (n)) // (2 * (n))) END)::DOUBLE / 100 END AS route_avg_arr_delay,
         CASE WHEN (n) > 0 THEN (CASE WHEN (late) < 0 THEN -((2 * abs(CAST(late AS HUGEINT)) * 10000 + (n)) // (2 * (n))) ELSE ((2 * abs(CAST(late AS HUGEINT)) * 10000 + (n)) // (2 * (n))) END)::DOUBLE / 10000 END AS route_delay_rate_15,
         CASE WHEN (dn) > 0 THEN (CASE WHEN (dis) < 0 THEN -((2 * abs(CAST(dis AS HUGEINT)) * 10 + (dn)) // (2 * (dn))) ELSE ((2 * abs(CAST(dis AS HUGEINT)) * 10 + (dn)) // (2 * (dn))) END)::DOUBLE / 10 END AS route_distance
  FROM route_sums WHERE n >= 50
)
SELECT route_id, split_part(route_id, '-', 1) AS origin,
       CASE WHEN contains(route_id, '-') THEN split_part(route_id, '-', 2) END AS dest
FROM route_stats
