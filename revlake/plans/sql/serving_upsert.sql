-- Serving table after merging the history snapshot: equal or later versions win.
WITH e AS ({serving_rows})
SELECT s.* FROM serving_bikes s LEFT JOIN e ON s.id = e.id
WHERE e.id IS NOT NULL AND coalesce(s.registration_updated_at > e.registration_updated_at,
                                    s.registration_updated_at IS NOT NULL AND e.registration_updated_at IS NULL)
   OR e.id IS NULL
UNION ALL
SELECT e.* FROM e LEFT JOIN serving_bikes s ON s.id = e.id
WHERE s.id IS NULL OR NOT coalesce(s.registration_updated_at > e.registration_updated_at,
                                   s.registration_updated_at IS NOT NULL AND e.registration_updated_at IS NULL)
