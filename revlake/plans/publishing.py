"""Publishing the latest versions: catalog tables, relational tables, merges."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.operators import serving as ops
from revlake.operators.snapshots import serving_snapshot
from revlake.operators.versions import latest_per_key
from revlake.sources import catalog, jdbc
from revlake.sources.paths import fresh_dir, fresh_name
from revlake.sources.tables import read_table
from revlake.spec import INGEST_DATE_COLUMNS

log = logging.getLogger(__name__)

PUBLISH_DATABASE = "revlake_published"


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_history")


def publish_to_catalog(spark: SparkSession, history: DataFrame, table: str,
                       database: str = PUBLISH_DATABASE, database_location: str | None = None) -> str:
    """Replace ``database.table`` with the current row of every record, all columns kept.

    The table keeps its name and is there at every moment, see :mod:`revlake.sources.catalog`.

    Rows with a null key are left out and their number is logged.
    """
    left_out = history.where(F.col("id").isNull()).count()
    if left_out:
        log.info("publish %s.%s: left out %d rows with a null id", database, table, left_out)
    catalog.ensure_database(spark, database, database_location)
    name = f"`{database}`.`{table}`"
    catalog.overwrite_table(latest_per_key(history), name)
    return name


def publish_to_jdbc(history: DataFrame, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Replace a relational table's rows with the ten-column serving snapshot.

    The key is checked before the target is touched; the existing table keeps
    its primary key and declared types.
    """
    rows = serving_snapshot(history)
    ops.check_primary_key(rows)
    jdbc.replace_rows(rows, url, table, properties)
    return rows


def publish_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored version of every record, all history columns, as a Parquet catalog table."""
    history = _history(spark, folder)
    name = publish_to_catalog(spark, history, "bikes", database_location=fresh_dir(spark, "catalog"))
    return spark.table(name).select(*history.columns)


def publish_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-column serving snapshot with its declared types, its key checked.

    Without a database to write to, this returns the validated rows that
    :func:`publish_to_jdbc` writes.
    """
    rows = serving_snapshot(_history(spark, folder))
    ops.check_primary_key(rows)
    return rows


def serving_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table against the latest history versions, record by record."""
    return ops.reconcile(read_table(spark, folder, "serving_bikes"), serving_snapshot(_history(spark, folder)))


def publish_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Only the inserts and updates that bring the serving table up to date."""
    return ops.delta(read_table(spark, folder, "serving_bikes"), serving_snapshot(_history(spark, folder)))


def serving_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Serving ids that are not plain decimal numbers or that history never stored."""
    return ops.key_audit(read_table(spark, folder, "serving_bikes"), _history(spark, folder).select("id"))


def merge_into_table(spark: SparkSession, table: str, source: DataFrame) -> None:
    """Merge ``source`` into a catalog serving table and swap the result in atomically."""
    target = spark.table(table)
    ops.check_primary_key(source)
    catalog.swap_in(spark, table, ops.upsert(target, source))


def serving_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table after merging the latest history snapshot into it.

    The serving table is copied into a catalog table of its own, merged in
    place twice (the second merge changes nothing) and read back.
    """
    name = f"`{PUBLISH_DATABASE}`.`{fresh_name('serving')}`"
    catalog.ensure_database(spark, PUBLISH_DATABASE, fresh_dir(spark, "catalog"))
    catalog.create_external_table(spark, read_table(spark, folder, "serving_bikes"), name,
                                  fresh_dir(spark, "serving"))
    source = serving_snapshot(_history(spark, folder))
    merge_into_table(spark, name, source)
    merge_into_table(spark, name, source)
    return spark.table(name)


# Rows that one task deals out to the date folders of a history before compaction.
ROWS_PER_TASK = 500_000
# Rows per compacted file; a day folder gets as many files as it needs, no more.
ROWS_PER_FILE = 2_000_000


def compact_table(spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Rewrite a history table's date folders into few large files.

    The catalog takes over one date after another.  Both copies of a date hold the
    same rows, so a reader misses none at any time.

    Each day's rows are spread over ``ceil(rows / rows_per_file)`` tasks of its own
    by a hash of the row, so a large day is written in parallel, a small one
    becomes one file, and no task writes two files.  Rows stay under their own ingest-date folder.
    """
    history = spark.table(table)
    key = F.concat_ws("-", *[F.col(c).cast("string") for c in INGEST_DATE_COLUMNS])
    tasks, places = 0, []
    for day, rows in history.groupBy(key).count().collect():
        files = -(-rows // rows_per_file)
        places += [F.lit(day), F.struct(F.lit(tasks).alias("first"), F.lit(files).alias("files"))]
        tasks += files
    place = F.element_at(F.create_map(*places), key) if places else F.struct(F.lit(0).alias("first"), F.lit(1).alias("files"))
    task = place["first"] + F.pmod(F.xxhash64(*history.columns), place["files"])
    laid_out = history.repartitionById(max(1, tasks), task.cast("int"))
    folder = catalog.beside(spark, table)
    laid_out.write.partitionBy(*INGEST_DATE_COLUMNS).parquet(folder)
    catalog.replace_partitions(spark, table, folder, catalog.partitions_in(spark, folder, list(INGEST_DATE_COLUMNS)))
    return folder


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """History rewritten into few files per ingest-date folder, read back after the swap."""
    history = _history(spark, folder)
    name = f"`{PUBLISH_DATABASE}`.`{fresh_name('history')}`"
    catalog.ensure_database(spark, PUBLISH_DATABASE, fresh_dir(spark, "catalog"))
    tasks = max(16, -(-history.count() // ROWS_PER_TASK))
    catalog.create_external_table(spark, history.repartition(tasks), name, fresh_dir(spark, "history"),
                                  list(INGEST_DATE_COLUMNS))
    compact_table(spark, name)
    return spark.table(name).select(*history.columns)
