-- Days from a source change to the load that first stored it.
SELECT CAST(make_date(ingest_year, ingest_month, ingest_day)
            - CAST(to_timestamp(registration_updated_at) AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lag_days,
       count(*) AS versions
FROM record_history WHERE id IS NOT NULL AND registration_updated_at IS NOT NULL GROUP BY 1
