-- Version keys landed more than once, with their distinct run days.
SELECT id, registration_updated_at, count(*) AS rows,
       CAST(count(DISTINCT CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE)) AS INTEGER) AS run_days
FROM landing_records WHERE id IS NOT NULL
GROUP BY id, registration_updated_at HAVING count(*) > 1
