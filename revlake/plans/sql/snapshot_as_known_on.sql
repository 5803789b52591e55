-- The snapshot as known after the load of 2024-03-15.
SELECT id, registration_updated_at, status, title, revision_number,
       make_date(ingest_year, ingest_month, ingest_day) AS ingest_date FROM record_history
WHERE id IS NOT NULL AND make_date(ingest_year, ingest_month, ingest_day) <= DATE '2024-03-15'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY registration_updated_at DESC NULLS LAST,
        ingest_year DESC, ingest_month DESC, ingest_day DESC, revision_number DESC) = 1
