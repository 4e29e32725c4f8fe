-- Every flying carrier code with its display name and whether the directory lists it.
-- DuckDB SQL over the raw tables, registered as views under their names.
SELECT c.carrier_id, coalesce(d.carrier_name, c.carrier_id) AS carrier_name, d.carrier_id IS NOT NULL AS known
FROM (SELECT DISTINCT unique_carrier AS carrier_id FROM flight_records WHERE unique_carrier IS NOT NULL) c
LEFT JOIN carrier_directory d ON c.carrier_id = d.carrier_id
