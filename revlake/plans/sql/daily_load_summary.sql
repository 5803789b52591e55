-- What each day's load reads, drops, repeats and appends.
WITH l AS (SELECT *, CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) AS d FROM landing_records),
k AS (SELECT DISTINCT id, registration_updated_at AS v, d FROM l WHERE id IS NOT NULL),
fk AS (SELECT id, v, min(d) AS d FROM k GROUP BY 1, 2),
ap AS (SELECT * FROM fk WHERE NOT EXISTS (SELECT 1 FROM record_history h WHERE h.id = fk.id
                                          AND h.registration_updated_at IS NOT DISTINCT FROM fk.v)),
fi AS (SELECT id, min(d) AS d FROM l WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM record_history WHERE id IS NOT NULL) GROUP BY id)
SELECT d AS run_day, count(*) AS rows_read, count(*) FILTER (WHERE id IS NULL) AS null_ids,
       (SELECT count(*) FROM k WHERE k.d = l.d) AS version_keys,
       count(*) FILTER (WHERE id IS NOT NULL) - (SELECT count(*) FROM k WHERE k.d = l.d) AS repeated_rows,
       (SELECT count(*) FROM ap WHERE ap.d = l.d) AS appended,
       (SELECT count(*) FROM fi WHERE fi.d = l.d) AS new_ids
FROM l GROUP BY d
