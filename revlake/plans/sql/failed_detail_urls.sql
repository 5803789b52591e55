-- Requested ids that never returned a usable record.
WITH d AS (
  SELECT *, coalesce(status_code = 200 AND try(json_type(body)) = 'OBJECT' AND try(json_type(body -> 'bike')) = 'OBJECT', false) AS ok
  FROM api_details)
SELECT run_id, listing, page, bike_id, arg_max_null(request_url, attempt) AS request_url,
       CAST(count(*) AS INTEGER) AS attempts, arg_max_null(status_code, attempt) AS last_status
FROM d GROUP BY run_id, listing, page, bike_id HAVING NOT bool_or(ok)
