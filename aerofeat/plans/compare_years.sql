-- Pinned yearly risks against the first pinned score of the flight, in whole points.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH latest_scores AS (
  SELECT session_id, route_id, carrier_id, flight_year, airport_id, blended_delay_risk, seq, pin_id
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id, route_id, carrier_id, flight_year
                                     ORDER BY seq DESC, pin_id DESC) AS rn FROM score_pins)
  WHERE rn = 1
)
, ranked AS (
  SELECT *, first_value(seq) OVER w AS bseq, first_value(flight_year) OVER w AS baseline_year,
         first_value(blended_delay_risk) OVER w AS brisk
  FROM latest_scores
  WINDOW w AS (PARTITION BY session_id, route_id, carrier_id ORDER BY seq, flight_year
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT session_id, route_id, carrier_id, flight_year, seq, (seq = bseq AND flight_year = baseline_year) AS is_baseline,
       baseline_year, CAST(floor((coalesce(blended_delay_risk, 0) - coalesce(brisk, 0)) * 100 + 0.5) AS BIGINT) AS delta_pp
FROM ranked
