-- Currently stolen records per trimmed, lower-cased theft location.
WITH cur AS ({current_rows})
SELECT nullif(lower(regexp_replace(stolen_location, '^\s+|\s+$', '', 'g')), '') AS location, count(*) AS stolen
FROM cur WHERE status = 'stolen' GROUP BY 1
