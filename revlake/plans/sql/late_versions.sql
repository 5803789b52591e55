-- Versions first landed after a greater version of the record was known.
WITH l AS (SELECT id, registration_updated_at AS v, CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) AS d
           FROM landing_records WHERE id IS NOT NULL AND registration_updated_at IS NOT NULL),
f AS (SELECT id, v, min(d) AS first_run_day FROM l GROUP BY id, v),
n AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM record_history h WHERE h.id = f.id AND h.registration_updated_at = f.v)),
k AS (SELECT n.id, n.v, n.first_run_day,
        greatest((SELECT max(h.registration_updated_at) FROM record_history h WHERE h.id = n.id),
                 (SELECT max(l.v) FROM l WHERE l.id = n.id AND l.d < n.first_run_day)) AS newest_known FROM n)
SELECT id, v AS registration_updated_at, first_run_day, newest_known FROM k WHERE newest_known > v
