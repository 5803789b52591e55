-- Serving table against the history snapshot, record by record.
WITH e AS ({serving_rows})
SELECT coalesce(s.id, e.id) AS id, s.registration_updated_at AS serving_version, e.registration_updated_at AS history_version,
  CASE WHEN s.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'extra'
       WHEN coalesce(s.registration_updated_at < e.registration_updated_at, s.registration_updated_at IS NULL AND e.registration_updated_at IS NOT NULL) THEN 'stale'
       WHEN coalesce(s.registration_updated_at > e.registration_updated_at, s.registration_updated_at IS NOT NULL AND e.registration_updated_at IS NULL) THEN 'ahead'
       WHEN s.api_url IS DISTINCT FROM e.api_url OR s.stolen_location IS DISTINCT FROM e.stolen_location
         OR s.manufacturer_name IS DISTINCT FROM e.manufacturer_name OR s.frame_model IS DISTINCT FROM e.frame_model
         OR s.status IS DISTINCT FROM e.status OR s.stolen IS DISTINCT FROM e.stolen OR s.title IS DISTINCT FROM e.title
         OR s.type_of_cycle IS DISTINCT FROM e.type_of_cycle THEN 'differs' ELSE 'same' END AS state
FROM serving_bikes s FULL JOIN e ON s.id = e.id
