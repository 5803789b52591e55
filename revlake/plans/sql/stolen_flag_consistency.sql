-- Rows whose stolen flag disagrees with the status, per run day.
SELECT CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) AS run_day, count(*) AS rows,
       count(*) FILTER (WHERE stolen IS NULL) AS null_flag,
       count(*) FILTER (WHERE stolen IS NOT NULL AND ((stolen AND coalesce(status = 'stolen', false) = false)
                                                  OR (NOT stolen AND coalesce(status = 'stolen', false)))) AS mismatched
FROM landing_records GROUP BY 1
