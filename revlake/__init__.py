"""revlake: versioned record history on Spark.

Collects records from paged JSON APIs, keeps every distinct version of every
record in a date-partitioned Parquet history with per-record revision numbers,
and publishes the latest version of each record to catalog tables or JDBC
targets.  Everything is a DataFrame -> DataFrame function; I/O sits at the
edges in ``revlake.sources``.
"""

from revlake.spec import HistorySpec, RECORD_FIELDS, SERVING_COLUMNS

__all__ = ["HistorySpec", "RECORD_FIELDS", "SERVING_COLUMNS"]
