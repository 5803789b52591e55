-- Per recorded crawl: the first page that is missing, unreadable, empty or lists a record that was never fetched.
WITH pg AS (
  SELECT run_id, listing, page, try(body -> 'bikes') AS bikes FROM api_pages WHERE status_code = 200
  QUALIFY row_number() OVER (PARTITION BY run_id, listing, page ORDER BY attempt DESC) = 1
), readable AS (
  SELECT * FROM pg WHERE json_type(bikes) = 'ARRAY'
), entries AS (
  SELECT run_id, listing, page, slot, CAST(json_extract(bikes, '$[' || slot || '].id') AS BIGINT) AS bike_id
  FROM (SELECT *, unnest(range(CAST(json_array_length(bikes) AS BIGINT))) AS slot FROM readable)
), fetched AS (
  SELECT run_id, listing, page, bike_id, arg_max(request_url, attempt) AS url,
         bool_or(coalesce(status_code = 200 AND try(json_type(body)) = 'OBJECT' AND try(json_type(body -> 'bike')) = 'OBJECT', false)) AS ok
  FROM api_details GROUP BY ALL
), states AS (
  SELECT r.run_id, r.listing, r.page, count(slot) AS records,
         min({'slot': slot, 'url': url}) FILTER (slot IS NOT NULL AND NOT coalesce(ok, false)) AS lost
  FROM readable r LEFT JOIN entries e USING (run_id, listing, page) LEFT JOIN fetched USING (run_id, listing, page, bike_id)
  GROUP BY ALL
), good AS (
  SELECT * FROM states WHERE records > 0 AND lost IS NULL
), ends AS (
  SELECT run_id, listing, min(page) AS page
  FROM (SELECT DISTINCT run_id, listing, 1 AS page FROM api_pages UNION SELECT run_id, listing, page + 1 FROM good)
  ANTI JOIN good USING (run_id, listing, page) GROUP BY ALL
)
SELECT run_id, listing, CASE WHEN coalesce(s.records = 0, false) THEN 'complete' ELSE 'failed' END AS outcome,
       CAST(e.page - 1 AS INTEGER) AS pages_landed,
       CAST((SELECT coalesce(sum(records), 0) FROM good g WHERE g.run_id = e.run_id AND g.listing = e.listing AND g.page < e.page) AS BIGINT)
         AS records_landed,
       CASE WHEN NOT coalesce(s.records = 0, false) THEN e.page END AS failed_page,
       CAST(s.lost.slot AS INTEGER) AS failed_slot, s.lost.url AS failed_url
FROM ends e LEFT JOIN states s USING (run_id, listing, page)
