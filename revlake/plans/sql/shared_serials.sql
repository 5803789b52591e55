-- Serials held by more than one record.
WITH s AS (
  SELECT DISTINCT upper(regexp_replace(serial, '^\s+|\s+$', '', 'g')) AS serial, id FROM (
    SELECT id, serial FROM record_history UNION ALL SELECT id, serial FROM landing_records)
  WHERE id IS NOT NULL AND serial IS NOT NULL)
SELECT serial, CAST(count(*) AS INTEGER) AS n, list_sort(list(id)) AS ids FROM s
WHERE serial <> '' AND serial <> 'UNKNOWN' GROUP BY serial HAVING count(*) > 1
