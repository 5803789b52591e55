-- Versions stored when 2024-04-05 and later days are loaded again from finished runs, onto what earlier loads stored.
WITH stored AS (
  SELECT DISTINCT id, registration_updated_at FROM record_history
  WHERE id IS NOT NULL AND make_date(ingest_year, ingest_month, ingest_day) < DATE '2024-04-05'
  UNION
  SELECT id, registration_updated_at FROM ({incremental_load}) WHERE make_date(ingest_year, ingest_month, ingest_day) < DATE '2024-04-05'
), batch AS (
  SELECT *, CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) AS run_day FROM landing_records
  WHERE id IS NOT NULL AND run_id IN (SELECT run_id FROM crawl_runs WHERE status = 'succeeded')
), firsts AS (
  SELECT * FROM batch WHERE run_day >= DATE '2024-04-05'
  QUALIFY row_number() OVER (PARTITION BY id, registration_updated_at ORDER BY run_day, run_id, listing, page, slot) = 1
), fresh AS (
  SELECT f.* FROM firsts f WHERE NOT EXISTS (
    SELECT 1 FROM stored s WHERE s.id = f.id AND s.registration_updated_at IS NOT DISTINCT FROM f.registration_updated_at)
), known AS (
  SELECT id, registration_updated_at, DATE '1900-01-01' AS run_day FROM stored
  UNION ALL SELECT id, registration_updated_at, run_day FROM fresh
)
SELECT f.* EXCLUDE (run_id, run_date, listing, page, slot, run_day),
       (SELECT CAST(count(*) AS INTEGER) FROM known k WHERE k.id = f.id AND k.run_day <= f.run_day
          AND coalesce(k.registration_updated_at, -1) <= coalesce(f.registration_updated_at, -1)) AS revision_number,
       CAST(year(run_day) AS INTEGER) AS ingest_year, CAST(month(run_day) AS INTEGER) AS ingest_month,
       CAST(day(run_day) AS INTEGER) AS ingest_day
FROM fresh f
