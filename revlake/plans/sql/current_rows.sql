-- Current row per non-null id of the history (used by the snapshot oracles).
SELECT * FROM record_history WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY registration_updated_at DESC NULLS LAST,
        ingest_year DESC, ingest_month DESC, ingest_day DESC, revision_number DESC) = 1
