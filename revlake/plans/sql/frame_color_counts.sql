-- Current records per frame colour, each colour once per record.
WITH cur AS ({current_rows}), colors AS (
  SELECT DISTINCT id, nullif(lower(regexp_replace(c, '^\s+|\s+$', '', 'g')), '') AS color
  FROM (SELECT id, unnest(frame_colors) AS c FROM cur))
SELECT color, count(*) AS records FROM colors WHERE color IS NOT NULL GROUP BY 1
