-- Snapshot after year-by-year merges; equal to the snapshot over the whole range.
-- DuckDB SQL over the raw tables, registered as views under their names.
SELECT airport_id, event_timestamp, created_at, log_id, origin_flights, origin_avg_arr_delay,
       origin_delay_rate_15, origin_avg_distance, origin_avg_elapsed_min
FROM (SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY event_timestamp DESC, created_at DESC, log_id DESC) AS rn
      FROM origin_feature_log
      WHERE event_timestamp >= TIMESTAMP '1988-01-01 00:00:00' AND event_timestamp <= TIMESTAMP '2009-01-01 00:00:00')
WHERE rn = 1
