-- Every version of record 999983 with its first sighting.
WITH b AS (
  SELECT registration_updated_at, make_date(ingest_year, ingest_month, ingest_day) AS d, true AS h
  FROM record_history WHERE id = 999983
  UNION ALL SELECT registration_updated_at, CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE), false
  FROM landing_records WHERE id = 999983)
SELECT registration_updated_at, min(d) AS first_seen, bool_or(h) AS in_history, count(*) AS seen_rows
FROM b GROUP BY 1
