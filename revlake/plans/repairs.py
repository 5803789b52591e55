"""Repairs of a stored history: loads undone and done again, records erased."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.dates import parse_run_date
from revlake.plans.loads import incremental_load, load_landed
from revlake.plans.publishing import PUBLISH_DATABASE
from revlake.sources import catalog
from revlake.sources.history import history_or_empty, loaded_before
from revlake.sources.paths import fresh_dir, fresh_name, kept
from revlake.sources.tables import read_table
from revlake.spec import DEFAULT_SPEC, HistorySpec

#: The run day from which loads are done again: that of the stopped run.
RELOADED_FROM = date(2024, 4, 5)


def reload_from(spark: SparkSession, table: str, landed: DataFrame, since: date,
                spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Undo all loads of a history table from ``since`` on, and load those run days of ``landed`` again.

    The days are loaded beside the table, onto what earlier loads stored, before the
    catalog drops the undone dates and takes the new ones.  Files of earlier dates are
    not touched.  A repair that stops, or is repeated, starts from the same earlier
    dates and ends with the same history.  Returns the rows of the reloaded dates.
    """
    earlier = loaded_before(since, spec)
    folder = catalog.beside(spark, table)
    stored = spark.table(table)
    load_landed(spark, landed.where(parse_run_date(spec.run_date) >= F.lit(since)), folder, stored=stored.where(earlier), spec=spec)
    loaded = history_or_empty(spark, folder, stored.schema)
    new = catalog.partitions_in(spark, folder, list(spec.ingest_date)) if loaded.inputFiles() else set()
    undone = {part for part in catalog.partitions_of(spark, table) if date(*(int(value) for _, value in part)) >= since}
    catalog.replace_partitions(spark, table, folder, new, undone)
    return spark.table(table).where(~earlier)


def reload_from_date(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a history into which a stopped run was loaded: that day and later ones again, from finished runs only."""
    stored, appended = read_table(spark, folder, "record_history"), incremental_load(spark, folder)
    table = f"`{PUBLISH_DATABASE}`.`{fresh_name('history')}`"
    catalog.ensure_database(spark, PUBLISH_DATABASE, fresh_dir(spark, "catalog"))
    catalog.create_external_table(spark, stored.unionByName(appended), table, fresh_dir(spark, "history"),
                                  list(DEFAULT_SPEC.ingest_date))
    finished = read_table(spark, folder, "crawl_runs").where("status = 'succeeded'").select("run_id")
    landed = read_table(spark, folder, "landing_records").join(finished, "run_id", "left_semi")
    return reload_from(spark, table, landed, RELOADED_FROM).select(*stored.columns)


def deleted_records(history: DataFrame, landed: DataFrame, serving: DataFrame, absent_days: int = 3,
                    spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Records that none of the latest ``absent_days`` run dates landed: last_seen, and their rows in each table.

    A shorter absence is no deletion.  Serving rows count if their key is exactly the record's as text.
    """
    day = parse_run_date(spec.run_date)
    recent = landed.select(day.alias("day")).where("day is not null").distinct().orderBy(F.desc("day")).limit(absent_days)
    since = recent.agg(F.min("day")).first()[0]
    found = (history.select(spec.key, F.lit(None).cast("date").alias("day"), F.lit(1).alias("stored"))
             .union(landed.select(spec.key, day, F.lit(0))).where(F.col(spec.key).isNotNull())
             .groupBy(spec.key).agg(F.max("day").alias("last_seen"), F.sum("stored").alias("history_rows"),
                                    F.sum(1 - F.col("stored")).alias("landing_rows")))
    gone = found.where(F.col("last_seen").isNull() | (F.col("last_seen") < F.lit(since)))
    served = serving.groupBy(F.col(spec.key).alias("_served")).agg(F.count("*").alias("serving_rows"))
    return gone.join(served, F.col(spec.key).cast("string") == F.col("_served"), "left").select(
        spec.key, "last_seen", "history_rows", "landing_rows", F.coalesce("serving_rows", F.lit(0)).alias("serving_rows"))


def erase(spark: SparkSession, table: str, keys: DataFrame, key: str = DEFAULT_SPEC.key) -> int:
    """Take the rows whose ``key`` is in ``keys`` out of a catalog table; returns how many partitions changed.

    Only partitions that hold such rows are written anew, and the catalog then points
    to the new files, so no erased row is left in a file in use.  Old files stay until
    the folder's owner deletes them.
    """
    rows, partitioned = spark.table(table), [column.name for column in spark.catalog.listColumns(table) if column.isPartition]
    hit = rows.join(keys, key, "left_semi")
    if not partitioned:
        if hit.isEmpty():
            return 0
        catalog.swap_in(spark, table, rows.join(keys, key, "left_anti").select(*rows.columns))
        return 1
    touched = hit.select(*partitioned).distinct().collect()
    if touched:
        inside = reduce(or_, [reduce(and_, [F.col(name) == part[name] for name in partitioned]) for part in touched])
        folder = catalog.beside(spark, table)
        left = rows.where(inside).join(keys, key, "left_anti").select(*rows.columns)
        left.write.partitionBy(*partitioned).parquet(folder)
        new = set() if left.isEmpty() else catalog.partitions_in(spark, folder, partitioned)
        catalog.replace_partitions(spark, table, folder, new, {tuple((name, str(part[name])) for name in partitioned) for part in touched})
    return len(touched)


def erase_deleted(spark: SparkSession, history: str, landing: str, serving: str) -> DataFrame:
    """Erase all records that the source has deleted from three catalog tables, and report them.

    The report is saved before anything is erased.  A run that stopped is repeated
    from there: landing comes last, as it tells which records are gone.
    """
    report = kept(deleted_records(*map(spark.table, (history, landing, serving))), "deleted-records")
    keys = report.select("id")
    erase(spark, serving, keys.select(F.col("id").cast("string").alias("id")))
    erase(spark, history, keys)
    erase(spark, landing, keys)
    return report


def erase_deleted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Erase withdrawn registrations from history, landed data and the serving table."""
    catalog.ensure_database(spark, PUBLISH_DATABASE, fresh_dir(spark, "catalog"))
    landed = read_table(spark, folder, "landing_records").withColumn("run_day", F.date_format(parse_run_date("run_date"), "yyyy-MM-dd"))
    tables = []
    for name, rows, parts in (("history", read_table(spark, folder, "record_history"), list(DEFAULT_SPEC.ingest_date)),
                              ("landing", landed, ["run_day"]), ("serving", read_table(spark, folder, "serving_bikes"), None)):
        tables.append(f"`{PUBLISH_DATABASE}`.`{fresh_name(name)}`")
        catalog.create_external_table(spark, rows, tables[-1], fresh_dir(spark, name), parts)
    return erase_deleted(spark, *tables)
