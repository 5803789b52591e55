-- Landed version keys of non-null ids that history does not hold, first row by position.
SELECT id, registration_updated_at, run_id, run_date, listing, page, slot, title
FROM landing_records l
WHERE id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM record_history h
  WHERE h.id = l.id AND h.registration_updated_at IS NOT DISTINCT FROM l.registration_updated_at)
QUALIFY row_number() OVER (PARTITION BY id, registration_updated_at ORDER BY run_id, listing, page, slot) = 1
