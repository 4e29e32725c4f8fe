-- The origin snapshot as one row per airport and feature name.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH snap AS (
SELECT airport_id, event_timestamp, created_at, log_id, origin_flights, origin_avg_arr_delay,
       origin_delay_rate_15, origin_avg_distance, origin_avg_elapsed_min
FROM (SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY event_timestamp DESC, created_at DESC, log_id DESC) AS rn
      FROM origin_feature_log
      WHERE event_timestamp >= TIMESTAMP '1988-01-01 00:00:00' AND event_timestamp <= TIMESTAMP '2009-01-01 00:00:00')
WHERE rn = 1
)
SELECT airport_id, 'origin_flights' AS feature_name, CAST(origin_flights AS BIGINT) AS int_value, CAST(NULL AS DOUBLE) AS float_value, event_timestamp FROM snap
UNION ALL
SELECT airport_id, 'origin_avg_arr_delay' AS feature_name, CAST(NULL AS BIGINT) AS int_value, origin_avg_arr_delay AS float_value, event_timestamp FROM snap
UNION ALL
SELECT airport_id, 'origin_delay_rate_15' AS feature_name, CAST(NULL AS BIGINT) AS int_value, origin_delay_rate_15 AS float_value, event_timestamp FROM snap
UNION ALL
SELECT airport_id, 'origin_avg_distance' AS feature_name, CAST(NULL AS BIGINT) AS int_value, origin_avg_distance AS float_value, event_timestamp FROM snap
UNION ALL
SELECT airport_id, 'origin_avg_elapsed_min' AS feature_name, CAST(NULL AS BIGINT) AS int_value, origin_avg_elapsed_min AS float_value, event_timestamp FROM snap
