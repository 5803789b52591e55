-- Records history serves that the crawl of 2024-04-08 no longer returned.
WITH cur AS ({current_rows}), li AS (
  SELECT id, max(make_date(ingest_year, ingest_month, ingest_day)) AS latest_ingest FROM record_history
  WHERE id IS NOT NULL GROUP BY id)
SELECT cur.id, cur.registration_updated_at, li.latest_ingest FROM cur JOIN li USING (id)
WHERE cur.id NOT IN (SELECT id FROM landing_records
                     WHERE CAST(try_strptime(trim(run_date), '%Y-%m-%d') AS DATE) = DATE '2024-04-08' AND id IS NOT NULL)
