-- Each spine row with the latest origin feature version available at its time, by brute force.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH cand AS (
  SELECT s.spine_id, s.airport_id, s.event_timestamp, f.event_timestamp AS feature_timestamp, f.origin_flights,
         f.origin_avg_arr_delay, f.origin_delay_rate_15, f.origin_avg_distance, f.origin_avg_elapsed_min,
         row_number() OVER (PARTITION BY s.spine_id ORDER BY f.event_timestamp DESC NULLS LAST, f.created_at DESC, f.log_id DESC) AS rn
  FROM training_spine s
  LEFT JOIN origin_feature_log f ON s.airport_id = f.airport_id AND f.event_timestamp <= s.event_timestamp
       AND f.event_timestamp >= s.event_timestamp - INTERVAL 36500 DAY
)
SELECT spine_id, airport_id, event_timestamp, feature_timestamp, origin_flights, origin_avg_arr_delay,
       origin_delay_rate_15, origin_avg_distance, origin_avg_elapsed_min
FROM cand WHERE rn = 1
