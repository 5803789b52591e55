-- Records added, changed or unchanged between the snapshots of 2024-03-10 and 2024-03-31.
WITH s AS (
  SELECT d, id, registration_updated_at AS v FROM record_history, (VALUES (DATE '2024-03-10'), (DATE '2024-03-31')) t(d)
  WHERE id IS NOT NULL AND make_date(ingest_year, ingest_month, ingest_day) <= d
  QUALIFY row_number() OVER (PARTITION BY d, id ORDER BY registration_updated_at DESC NULLS LAST,
          ingest_year DESC, ingest_month DESC, ingest_day DESC, revision_number DESC) = 1
), o AS (SELECT * FROM s WHERE d = DATE '2024-03-10'), n AS (SELECT * FROM s WHERE d = DATE '2024-03-31')
SELECT coalesce(o.id, n.id) AS id, o.v AS old_version, n.v AS new_version,
       CASE WHEN o.id IS NULL THEN 'added' WHEN o.v IS DISTINCT FROM n.v THEN 'changed' ELSE 'unchanged' END AS change
FROM o FULL JOIN n ON o.id = n.id
