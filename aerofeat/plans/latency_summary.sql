-- Exact min, median, p95 by rank, max and mean of read latencies per mode and region.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH s AS (
  SELECT mode, region, count(*) AS n, min(latency_ms) AS mn, max(latency_ms) AS mx, avg(latency_ms) AS mean,
         quantile_cont(latency_ms, 0.5) AS med, list_sort(list(latency_ms)) AS vals
  FROM latency_samples WHERE latency_ms IS NOT NULL GROUP BY 1, 2
)
SELECT mode, region, n AS samples, CASE WHEN mn IS NULL OR isnan(mn) THEN NULL ELSE CAST(printf('%.2f', mn) AS DOUBLE) END AS min_ms, CASE WHEN med IS NULL OR isnan(med) THEN NULL ELSE CAST(printf('%.2f', med) AS DOUBLE) END AS median_ms,
       CASE WHEN vals[CAST(floor(0.95 * (n - 1)) AS BIGINT) + 1] IS NULL OR isnan(vals[CAST(floor(0.95 * (n - 1)) AS BIGINT) + 1]) THEN NULL ELSE CAST(printf('%.2f', vals[CAST(floor(0.95 * (n - 1)) AS BIGINT) + 1]) AS DOUBLE) END AS p95_ms, CASE WHEN mx IS NULL OR isnan(mx) THEN NULL ELSE CAST(printf('%.2f', mx) AS DOUBLE) END AS max_ms,
       CASE WHEN mean IS NULL OR isnan(mean) THEN NULL ELSE CAST(printf('%.2f', mean) AS DOUBLE) END AS mean_ms
FROM s
