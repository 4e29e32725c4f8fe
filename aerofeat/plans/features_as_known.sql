-- Delay profiles of each training row's year from flights loaded by the row's time.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH spine AS (SELECT *, row_number() OVER () AS row_id FROM training_spine),
valid AS (
  SELECT CAST(year(flight_date) AS BIGINT) AS flight_year, unique_carrier, origin, origin || '-' || dest AS route_id,
         arr_delay, ingested_at
  FROM flight_records
  WHERE arr_delay IS NOT NULL AND flight_date >= DATE '1988-01-01' AND flight_date < DATE '2008-01-01'
),
known AS (
  SELECT s.row_id, k.kind, count(*) AS n, sum(arr_delay)::HUGEINT AS total, count_if(arr_delay > 15)::HUGEINT AS late
  FROM spine s
  JOIN valid v ON v.flight_year = s.flight_year AND v.ingested_at <= s.event_timestamp
  CROSS JOIN (VALUES ('origin'), ('carrier'), ('route')) k(kind)
  WHERE CASE k.kind WHEN 'origin' THEN v.origin = s.airport_id WHEN 'carrier' THEN v.unique_carrier = s.carrier_id
                    ELSE v.route_id = s.route_id END
  GROUP BY 1, 2
),
profiles AS (
  SELECT row_id, kind, n, sign(total) * ((200 * abs(total) + n) // (2 * n)) / 100.0 AS mean_delay,
         ((20000 * late + n) // (2 * n)) / 10000.0 AS late_share
  FROM known
)
SELECT s.spine_id, s.is_late,
       coalesce(o.n, 0) AS origin_flights, o.mean_delay::DOUBLE AS origin_avg_arr_delay, o.late_share::DOUBLE AS origin_delay_rate_15,
       coalesce(c.n, 0) AS carrier_flights, c.mean_delay::DOUBLE AS carrier_avg_arr_delay, c.late_share::DOUBLE AS carrier_delay_rate_15,
       coalesce(r.n, 0) AS route_flights, r.mean_delay::DOUBLE AS route_avg_arr_delay, r.late_share::DOUBLE AS route_delay_rate_15
FROM spine s
LEFT JOIN profiles o ON o.row_id = s.row_id AND o.kind = 'origin'
LEFT JOIN profiles c ON c.row_id = s.row_id AND c.kind = 'carrier'
LEFT JOIN profiles r ON r.row_id = s.row_id AND r.kind = 'route'
