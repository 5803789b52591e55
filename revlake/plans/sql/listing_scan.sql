-- Listed ids per recorded listing, page 1 up to the first empty page.
WITH pg AS (
  SELECT run_id, listing, page, body FROM api_pages WHERE status_code = 200
  QUALIFY row_number() OVER (PARTITION BY run_id, listing, page ORDER BY attempt DESC) = 1
), ne AS (
  SELECT run_id, listing, page, CAST(try(json_extract(body, '$.bikes[*].id')) AS BIGINT[]) AS ids FROM pg
), ok AS (
  SELECT * FROM ne WHERE len(ids) > 0
  QUALIFY page = row_number() OVER (PARTITION BY run_id, listing ORDER BY page)
)
SELECT run_id, listing, page, CAST(generate_subscripts(ids, 1) - 1 AS INTEGER) AS position, unnest(ids) AS bike_id FROM ok
