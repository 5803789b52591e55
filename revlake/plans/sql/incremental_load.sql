-- Rows appended by loading every landed run day, in date order, onto the
-- stored history: first row per version key by landing position, unseen keys
-- only, numbered among the versions known at the load that first sees them.
WITH batch AS (
  SELECT *, CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) AS run_day
  FROM landing_records WHERE id IS NOT NULL
), days AS (
  SELECT DISTINCT run_day FROM batch
), stored AS (
  SELECT DISTINCT id, registration_updated_at FROM record_history WHERE id IS NOT NULL
), firsts AS (
  SELECT * FROM batch
  QUALIFY row_number() OVER (PARTITION BY id, registration_updated_at
                             ORDER BY run_day, run_id, listing, page, slot) = 1
), fresh AS (
  SELECT f.* FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.id = f.id
                    AND s.registration_updated_at IS NOT DISTINCT FROM f.registration_updated_at)
), known AS (
  SELECT id, registration_updated_at, DATE '1900-01-01' AS run_day FROM stored
  UNION ALL SELECT id, registration_updated_at, run_day FROM fresh
), ranked AS (
  SELECT k.id, k.registration_updated_at, k.run_day AS first_day, d.run_day AS load_day,
         row_number() OVER (PARTITION BY d.run_day, k.id ORDER BY k.registration_updated_at NULLS FIRST) AS rn
  FROM known k JOIN days d ON k.run_day <= d.run_day
)
SELECT f.* EXCLUDE (run_id, run_date, listing, page, slot, run_day),
       CAST(r.rn AS INTEGER) AS revision_number,
       CAST(year(f.run_day) AS INTEGER) AS ingest_year,
       CAST(month(f.run_day) AS INTEGER) AS ingest_month,
       CAST(day(f.run_day) AS INTEGER) AS ingest_day
FROM fresh f JOIN ranked r
  ON r.id = f.id AND r.registration_updated_at IS NOT DISTINCT FROM f.registration_updated_at
 AND r.first_day = f.run_day AND r.load_day = f.run_day
