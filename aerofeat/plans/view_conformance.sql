-- The origin feature log projected onto its view in served types.
-- DuckDB SQL over the raw tables, registered as views under their names.
SELECT airport_id, event_timestamp, origin_flights, CAST(origin_avg_arr_delay AS FLOAT) AS origin_avg_arr_delay,
       CAST(origin_delay_rate_15 AS FLOAT) AS origin_delay_rate_15, CAST(origin_avg_distance AS FLOAT) AS origin_avg_distance,
       CAST(origin_avg_elapsed_min AS FLOAT) AS origin_avg_elapsed_min
FROM origin_feature_log
