-- Climate-element readings that passed the quality check, 1988-2007.
-- DuckDB SQL over the raw tables, registered as views under their names.
WITH quality_readings AS (
  SELECT station_id, obs_date, element, data_value FROM weather_readings
  WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'AWND', 'WT01', 'WT03')
    AND coalesce(q_flag, '') = ''
    AND obs_date >= DATE '1988-01-01' AND obs_date < DATE '2008-01-01'
)
SELECT * FROM quality_readings
