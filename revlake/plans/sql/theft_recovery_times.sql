-- Hours from the first stolen version to the next recovered one, per record.
WITH s AS (
  SELECT id, min(registration_updated_at) AS st FROM record_history
  WHERE id IS NOT NULL AND registration_updated_at IS NOT NULL AND status = 'stolen' GROUP BY id
), r AS (
  SELECT s.id, s.st, min(h.registration_updated_at) AS rc FROM s JOIN record_history h
    ON h.id = s.id AND h.status = 'recovered' AND h.registration_updated_at > s.st GROUP BY s.id, s.st)
SELECT id, to_timestamp(st) AS stolen_at, to_timestamp(rc) AS recovered_at, (rc - st) / 3600.0 AS hours FROM r
