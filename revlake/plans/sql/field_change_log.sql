-- Field changes between consecutive stored versions.
WITH v AS (
  SELECT id, registration_updated_at, api_url, stolen_location, manufacturer_name, frame_model, status,
         CASE WHEN stolen THEN 'true' WHEN NOT stolen THEN 'false' END AS stolen, title, type_of_cycle
  FROM record_history WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, registration_updated_at
          ORDER BY ingest_year, ingest_month, ingest_day, revision_number) = 1
), u AS (
  SELECT id, registration_updated_at AS v, f, x FROM v
  UNPIVOT INCLUDE NULLS (x FOR f IN (api_url, stolen_location, manufacturer_name, frame_model, status, stolen, title, type_of_cycle))
), p AS (
  SELECT id, lag(v) OVER w AS from_version, v AS to_version, f AS field, lag(x) OVER w AS old_value, x AS new_value,
         row_number() OVER w AS rn
  FROM u WINDOW w AS (PARTITION BY id, f ORDER BY v NULLS FIRST))
SELECT id, from_version, to_version, field, old_value, new_value FROM p
WHERE rn > 1 AND old_value IS DISTINCT FROM new_value
