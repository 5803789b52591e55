-- Inserts and updates bringing the serving table up to the history snapshot.
WITH e AS ({serving_rows})
SELECT CASE WHEN s.id IS NULL THEN 'insert' ELSE 'update' END AS op, e.*
FROM e LEFT JOIN serving_bikes s ON s.id = e.id
WHERE s.id IS NULL OR s.registration_updated_at IS DISTINCT FROM e.registration_updated_at
   OR s.api_url IS DISTINCT FROM e.api_url OR s.stolen_location IS DISTINCT FROM e.stolen_location
   OR s.manufacturer_name IS DISTINCT FROM e.manufacturer_name OR s.frame_model IS DISTINCT FROM e.frame_model
   OR s.status IS DISTINCT FROM e.status OR s.stolen IS DISTINCT FROM e.stolen OR s.title IS DISTINCT FROM e.title
   OR s.type_of_cycle IS DISTINCT FROM e.type_of_cycle
