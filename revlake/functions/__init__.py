"""Column expressions: built-in Spark functions composed, no Python UDFs."""

from revlake.functions.dates import (
    date_of_epoch,
    epoch_of_date,
    ingest_date,
    parse_run_date,
    timestamp_of_epoch,
)

__all__ = [
    "date_of_epoch",
    "epoch_of_date",
    "ingest_date",
    "parse_run_date",
    "timestamp_of_epoch",
]
