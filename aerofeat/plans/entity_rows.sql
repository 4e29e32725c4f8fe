-- The four entity keys of every scoring request.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH entity_rows AS (
  SELECT request_id, origin AS airport_id, carrier AS carrier_id, origin || '-' || dest AS route_id, flight_year
  FROM score_requests
)
SELECT * FROM entity_rows
