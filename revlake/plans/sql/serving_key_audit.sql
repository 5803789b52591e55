-- Serving ids that are not canonical decimals or that history never stored.
SELECT id, CASE WHEN NOT regexp_full_match(id, '0|[1-9][0-9]*') THEN 'not_numeric' ELSE 'unknown_id' END AS problem
FROM serving_bikes
WHERE NOT regexp_full_match(id, '0|[1-9][0-9]*')
   OR TRY_CAST(id AS BIGINT) NOT IN (SELECT id FROM record_history WHERE id IS NOT NULL)
   OR TRY_CAST(id AS BIGINT) IS NULL
