-- Counts of broken keys, numbering and partition values.
WITH h AS (SELECT *, CAST(try_strptime(ingest_year || '-' || ingest_month || '-' || ingest_day, '%Y-%m-%d') AS DATE) AS d
           FROM record_history)
SELECT 'null_id' AS "check", count(*) FILTER (WHERE id IS NULL) AS rows FROM h
UNION ALL SELECT 'revision_below_one', count(*) FILTER (WHERE revision_number < 1) FROM h
UNION ALL SELECT 'bad_ingest_date', count(*) FILTER (WHERE d IS NULL) FROM h
UNION ALL SELECT 'ingest_before_version', count(*) FILTER (
  WHERE registration_updated_at IS NOT NULL AND d < CAST(to_timestamp(registration_updated_at) AT TIME ZONE 'UTC' AS DATE)) FROM h
UNION ALL SELECT 'repeated_version_key', coalesce(sum(c), 0) FROM (
  SELECT count(*) AS c FROM h WHERE id IS NOT NULL GROUP BY id, registration_updated_at HAVING count(*) > 1)
