-- Records that the latest three run dates did not land, with the rows they have in each table.
WITH landed AS (
  SELECT id, CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) AS run_day FROM landing_records
), rows AS (
  SELECT id, NULL AS run_day, 1 AS stored FROM record_history UNION ALL SELECT id, run_day, 0 FROM landed
)
SELECT id, max(run_day) AS last_seen, CAST(sum(stored) AS BIGINT) AS history_rows, CAST(sum(1 - stored) AS BIGINT) AS landing_rows,
       (SELECT count(*) FROM serving_bikes s WHERE s.id = CAST(r.id AS VARCHAR)) AS serving_rows
FROM rows r WHERE id IS NOT NULL GROUP BY id
HAVING NOT coalesce(max(run_day) IN (SELECT DISTINCT run_day FROM landed ORDER BY run_day DESC LIMIT 3), false)
