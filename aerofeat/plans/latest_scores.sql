-- The last pinned score per session, route, carrier and year.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH latest_scores AS (
  SELECT session_id, route_id, carrier_id, flight_year, airport_id, blended_delay_risk, seq, pin_id
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id, route_id, carrier_id, flight_year
                                     ORDER BY seq DESC, pin_id DESC) AS rn FROM score_pins)
  WHERE rn = 1
)
SELECT * FROM latest_scores
