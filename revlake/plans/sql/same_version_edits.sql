-- Version keys landed with differing content under one key.
WITH c AS (SELECT DISTINCT id, registration_updated_at, api_url, stolen_location, manufacturer_name, frame_model,
                  status, stolen, title, type_of_cycle FROM landing_records WHERE id IS NOT NULL)
SELECT id, registration_updated_at, CAST(count(*) AS INTEGER) AS variants,
  list_filter([
    CASE WHEN count(DISTINCT api_url) + max(CASE WHEN api_url IS NULL THEN 1 ELSE 0 END) > 1 THEN 'api_url' END,
    CASE WHEN count(DISTINCT frame_model) + max(CASE WHEN frame_model IS NULL THEN 1 ELSE 0 END) > 1 THEN 'frame_model' END,
    CASE WHEN count(DISTINCT manufacturer_name) + max(CASE WHEN manufacturer_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'manufacturer_name' END,
    CASE WHEN count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) > 1 THEN 'status' END,
    CASE WHEN count(DISTINCT stolen) + max(CASE WHEN stolen IS NULL THEN 1 ELSE 0 END) > 1 THEN 'stolen' END,
    CASE WHEN count(DISTINCT stolen_location) + max(CASE WHEN stolen_location IS NULL THEN 1 ELSE 0 END) > 1 THEN 'stolen_location' END,
    CASE WHEN count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) > 1 THEN 'title' END,
    CASE WHEN count(DISTINCT type_of_cycle) + max(CASE WHEN type_of_cycle IS NULL THEN 1 ELSE 0 END) > 1 THEN 'type_of_cycle' END
  ], lambda x: x IS NOT NULL) AS fields
FROM c GROUP BY id, registration_updated_at HAVING count(*) > 1
