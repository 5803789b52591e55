-- Per requested id: attempts, last status, first usable attempt, statuses seen before it.
WITH d AS (
  SELECT *, coalesce(status_code = 200 AND try(json_type(body)) = 'OBJECT'
                     AND try(json_type(body -> 'bike')) = 'OBJECT', false) AS ok
  FROM api_details
), g AS (
  SELECT run_id, listing, page, bike_id, CAST(count(*) AS INTEGER) AS attempts,
         arg_max_null(status_code, attempt) AS last_status, min(attempt) FILTER (WHERE ok) AS first_success
  FROM d GROUP BY run_id, listing, page, bike_id)
SELECT g.*, first_success IS NOT NULL AS succeeded,
       coalesce((SELECT list_sort(list(DISTINCT x.status_code)) FROM d x
                 WHERE x.run_id = g.run_id AND x.listing = g.listing AND x.page = g.page AND x.bike_id = g.bike_id
                   AND x.status_code IS NOT NULL AND (g.first_success IS NULL OR x.attempt < g.first_success)),
                []) AS retried_statuses
FROM g
