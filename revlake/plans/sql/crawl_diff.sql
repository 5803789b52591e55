-- Ids that appeared, disappeared or showed other versions between consecutive run days.
WITH t AS (SELECT DISTINCT id, CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) AS d, registration_updated_at AS v
           FROM landing_records WHERE id IS NOT NULL),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS pd FROM (SELECT DISTINCT d FROM t)),
cur AS (SELECT id, d, list_sort(list(coalesce(v, -1))) AS vs FROM t GROUP BY 1, 2),
pairs AS (SELECT d, pd FROM days WHERE pd IS NOT NULL)
SELECT pr.d AS run_day, c.id, 'appeared' AS change FROM pairs pr JOIN cur c ON c.d = pr.d
  WHERE NOT EXISTS (SELECT 1 FROM cur p WHERE p.d = pr.pd AND p.id = c.id)
UNION ALL
SELECT pr.d, p.id, 'disappeared' FROM pairs pr JOIN cur p ON p.d = pr.pd
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.d = pr.d AND c.id = p.id)
UNION ALL
SELECT pr.d, c.id, 'changed' FROM pairs pr JOIN cur c ON c.d = pr.d JOIN cur p ON p.d = pr.pd AND p.id = c.id
  WHERE c.vs <> p.vs
