-- Currently stolen records per one-degree cell of their theft coordinates.
WITH cur AS ({current_rows})
SELECT CAST(floor(stolen_record.latitude) AS INTEGER) AS lat_cell,
       CAST(floor(stolen_record.longitude) AS INTEGER) AS lon_cell, count(*) AS stolen
FROM cur WHERE status = 'stolen' AND stolen_record.latitude IS NOT NULL AND stolen_record.longitude IS NOT NULL
GROUP BY 1, 2
