-- Records per UTC day of their earliest known version.
WITH f AS (
  SELECT id, min(registration_updated_at) AS fs FROM (
    SELECT id, registration_updated_at FROM record_history
    UNION ALL SELECT id, registration_updated_at FROM landing_records)
  WHERE id IS NOT NULL GROUP BY id HAVING min(registration_updated_at) IS NOT NULL)
SELECT CAST(to_timestamp(fs) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ids FROM f GROUP BY 1
