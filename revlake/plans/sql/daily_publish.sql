-- What each day's publish of the latest version per record changed; the last day runs twice.
WITH appended AS ({incremental_load}
), versions AS (
  SELECT id, registration_updated_at AS version, 0 AS publish_no FROM record_history WHERE id IS NOT NULL
  UNION ALL
  SELECT id, registration_updated_at, d.publish_no FROM appended a
  JOIN (SELECT run_day, row_number() OVER (ORDER BY run_day) AS publish_no
        FROM (SELECT DISTINCT CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) AS run_day FROM landing_records)) d
    ON d.run_day = make_date(a.ingest_year, a.ingest_month, a.ingest_day)
), days AS (
  SELECT run_day, row_number() OVER (ORDER BY run_day) AS publish_no
  FROM (SELECT DISTINCT CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) AS run_day FROM landing_records)
), publishes AS (
  SELECT publish_no, run_day FROM days UNION ALL SELECT max(publish_no) + 1, max(run_day) FROM days UNION ALL SELECT 0, NULL
), tables AS (
  SELECT p.publish_no, v.id, max(coalesce(v.version, -1)) AS version
  FROM publishes p JOIN versions v ON v.publish_no <= p.publish_no GROUP BY ALL
), changes AS (
  SELECT *, lag(version) OVER (PARTITION BY id ORDER BY publish_no) AS before FROM tables
)
SELECT CAST(p.publish_no AS INTEGER) AS publish_no, p.run_day,
       (SELECT count(*) FROM versions v WHERE v.publish_no = p.publish_no) AS appended, count(*) AS published,
       count(*) FILTER (before IS NULL) AS added, count(*) FILTER (before <> version) AS updated,
       count(*) FILTER (before = version) AS unchanged
FROM publishes p JOIN changes c USING (publish_no) WHERE p.publish_no > 0 GROUP BY ALL
