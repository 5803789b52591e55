-- First landed row per version key (nulls equal), by landing position.
SELECT * FROM landing_records
QUALIFY row_number() OVER (PARTITION BY id, registration_updated_at
                           ORDER BY run_id, listing, page, slot) = 1
