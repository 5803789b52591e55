-- Each record's latest version at or before 2024-03-15 00:00 UTC.
SELECT id, registration_updated_at, status, stolen, title, revision_number FROM record_history
WHERE id IS NOT NULL AND (registration_updated_at IS NULL OR registration_updated_at <= 1710460800)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY registration_updated_at DESC NULLS LAST,
        ingest_year DESC, ingest_month DESC, ingest_day DESC, revision_number DESC) = 1
