-- Records by number of distinct stored versions (null counts as one).
WITH per_id AS (
  SELECT id, CAST(count(DISTINCT coalesce(CAST(registration_updated_at AS VARCHAR), 'null')) AS INTEGER) AS versions
  FROM record_history WHERE id IS NOT NULL GROUP BY id)
SELECT versions, count(*) AS ids FROM per_id GROUP BY 1
