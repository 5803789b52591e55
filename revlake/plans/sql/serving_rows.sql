-- The ten-column serving snapshot of the history.
SELECT CAST(id AS VARCHAR) AS id, to_timestamp(registration_updated_at) AS registration_updated_at,
       api_url, stolen_location, manufacturer_name, frame_model, status,
       CASE WHEN stolen THEN 'true' WHEN NOT stolen THEN 'false' END AS stolen, title, type_of_cycle
FROM ({current_rows})
