-- Twenty records with the most distinct versions over history and crawls.
WITH b AS (
  SELECT id, registration_updated_at FROM record_history WHERE id IS NOT NULL
  UNION ALL SELECT id, registration_updated_at FROM landing_records WHERE id IS NOT NULL
), per_id AS (
  SELECT id, count(DISTINCT coalesce(CAST(registration_updated_at AS VARCHAR), 'null')) AS versions, count(*) AS rows
  FROM b GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY versions DESC, id) AS INTEGER) AS rank, id, versions, rows
FROM per_id ORDER BY versions DESC, id LIMIT 20
