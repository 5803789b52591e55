-- Ten manufacturers with the most current records.
WITH cur AS ({current_rows}), counts AS (
  SELECT nullif(lower(regexp_replace(regexp_replace(manufacturer_name, '\s+', ' ', 'g'), '^ | $', '', 'g')), '') AS manufacturer,
         count(*) AS records
  FROM cur GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY records DESC, manufacturer) AS INTEGER) AS rank, manufacturer, records
FROM counts WHERE manufacturer IS NOT NULL ORDER BY records DESC, manufacturer LIMIT 10
