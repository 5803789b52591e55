-- Keys of the 2024-04-08 landing that would break the serving primary key.
SELECT CAST(id AS VARCHAR) AS id, count(*) AS rows FROM landing_records
WHERE CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) = DATE '2024-04-08'
GROUP BY 1 HAVING id IS NULL OR count(*) > 1
