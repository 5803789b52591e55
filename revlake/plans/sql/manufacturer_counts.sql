-- Current records and stolen records per normalised manufacturer name.
WITH cur AS ({current_rows})
SELECT nullif(lower(regexp_replace(regexp_replace(manufacturer_name, '\s+', ' ', 'g'), '^ | $', '', 'g')), '') AS manufacturer,
       count(*) AS records, count(*) FILTER (WHERE status = 'stolen') AS stolen
FROM cur GROUP BY 1
