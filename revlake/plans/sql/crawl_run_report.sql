-- Duration and landed volume per crawl run.
SELECT r.run_id, r.status, CAST(floor(epoch_us(r.finished_at) / 1e6 - epoch_us(r.started_at) / 1e6) AS BIGINT) AS duration_s,
       coalesce(l.rows, 0) AS landed_rows, coalesce(l.ids, 0) AS landed_ids, coalesce(l.pages, 0) AS pages
FROM crawl_runs r LEFT JOIN (
  SELECT run_id, count(*) AS rows, count(DISTINCT id) AS ids, count(DISTINCT (listing, page)) AS pages
  FROM landing_records GROUP BY run_id) l USING (run_id)
