-- Ids whose greatest shown version fell below the previous run day's.
WITH s AS (SELECT id, CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) AS d, max(registration_updated_at) AS shown
           FROM landing_records WHERE id IS NOT NULL AND registration_updated_at IS NOT NULL GROUP BY 1, 2),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS pd FROM (SELECT DISTINCT CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) AS d FROM landing_records))
SELECT s.d AS run_day, s.id, s.shown, p.shown AS previous_version
FROM s JOIN days ON days.d = s.d JOIN s p ON p.id = s.id AND p.d = days.pd WHERE s.shown < p.shown
