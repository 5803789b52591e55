-- Page to resume from for every listing of a stopped crawl.
SELECT l.run_id, listing, max(page) AS last_page, max(page) + 1 AS resume_page, count(*) AS landed_rows
FROM landing_records l JOIN crawl_runs r ON r.run_id = l.run_id AND r.status = 'stopped'
GROUP BY l.run_id, listing
