-- Status pairs over consecutive stored versions.
WITH v AS (
  SELECT * FROM record_history WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, registration_updated_at
          ORDER BY ingest_year, ingest_month, ingest_day, revision_number) = 1
), p AS (
  SELECT lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY id ORDER BY registration_updated_at NULLS FIRST))
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE rn > 1 GROUP BY 1, 2
