-- Stored versions as intervals to the next greater version.
WITH v AS (
  SELECT * FROM record_history WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, registration_updated_at
          ORDER BY ingest_year, ingest_month, ingest_day, revision_number) = 1
), n AS (SELECT *, lead(registration_updated_at) OVER (PARTITION BY id ORDER BY registration_updated_at NULLS FIRST) AS nx FROM v)
SELECT id, registration_updated_at, to_timestamp(registration_updated_at) AS valid_from, to_timestamp(nx) AS valid_to,
       nx IS NULL AS is_current, status, title FROM n
