-- Landing positions whose row cannot be stored as a proper version.
WITH r AS (
  SELECT DISTINCT run_id, listing, page, slot, id,
    CASE WHEN id IS NULL THEN 'null_id' WHEN registration_updated_at IS NULL THEN 'null_version'
         WHEN registration_updated_at > epoch(CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE)) + 86400 THEN 'future_version'
         WHEN try_strptime(trim(run_date), '%Y-%m-%d') IS NULL THEN 'bad_run_date' END AS reason
  FROM landing_records)
SELECT * FROM r WHERE reason IS NOT NULL
