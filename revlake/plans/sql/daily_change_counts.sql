-- Distinct versions and records per UTC day of version time, over history and crawls.
WITH k AS (
  SELECT DISTINCT id, registration_updated_at FROM (
    SELECT id, registration_updated_at FROM record_history
    UNION ALL SELECT id, registration_updated_at FROM landing_records)
  WHERE id IS NOT NULL AND registration_updated_at IS NOT NULL)
SELECT CAST(to_timestamp(registration_updated_at) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS versions, count(DISTINCT id) AS records FROM k GROUP BY 1
