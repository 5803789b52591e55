-- Typed run dates checked: zero padding optional, impossible dates rejected.
WITH d AS (
  SELECT run_id, run_date,
         CASE WHEN regexp_full_match(trim(run_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) END AS run_day
  FROM crawl_runs)
SELECT run_id, run_date, run_day IS NOT NULL AS valid, run_day,
       CAST(year(run_day) AS INTEGER) AS ingest_year, CAST(month(run_day) AS INTEGER) AS ingest_month,
       CAST(day(run_day) AS INTEGER) AS ingest_day
FROM d
