-- Ids a crawl listed more than once across its listings.
WITH pg AS (
  SELECT run_id, listing, page, body FROM api_pages WHERE status_code = 200
  QUALIFY row_number() OVER (PARTITION BY run_id, listing, page ORDER BY attempt DESC) = 1
), ne AS (
  SELECT run_id, listing, page, CAST(try(json_extract(body, '$.bikes[*].id')) AS BIGINT[]) AS ids FROM pg
), ok AS (
  SELECT * FROM ne WHERE len(ids) > 0
  QUALIFY page = row_number() OVER (PARTITION BY run_id, listing ORDER BY page)
), e AS (SELECT run_id, listing, page, unnest(ids) AS bike_id FROM ok)
SELECT run_id, bike_id, CAST(count(DISTINCT listing) AS INTEGER) AS listings, CAST(count(*) AS INTEGER) AS entries,
       list_sort(list(DISTINCT page)) AS pages
FROM e GROUP BY run_id, bike_id HAVING count(*) > 1
