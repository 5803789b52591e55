-- Request attempts per run, kind, status and attempt number.
SELECT run_id, kind, status_code, attempt, count(*) AS requests FROM (
  SELECT run_id, 'listing' AS kind, status_code, attempt FROM api_pages
  UNION ALL SELECT run_id, 'detail', status_code, attempt FROM api_details)
GROUP BY ALL
