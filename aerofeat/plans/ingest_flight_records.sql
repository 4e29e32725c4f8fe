-- The ingested flights table: every raw flight record unchanged.
-- DuckDB SQL over the raw tables, registered as views under their names.
SELECT * FROM flight_records
