"""Jobs that read stored history and landed crawls together."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlake.functions.dates import date_of_epoch, ingest_date, parse_run_date
from revlake.operators.versions import latest_per_key
from revlake.sources.tables import read_table

FLEET_RECORD = 999983


def _both(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Rows of history and landed crawls together, only ``columns`` read from each."""
    history = read_table(spark, folder, "record_history").select(*columns)
    landed = read_table(spark, folder, "landing_records").select(*columns)
    return history.unionByName(landed)


def most_revised_records(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` records with the most distinct versions over history and crawls."""
    keys = (_both(spark, folder, "id", "registration_updated_at").where(F.col("id").isNotNull())
            .groupBy("id", "registration_updated_at").agg(F.count(F.lit(1)).alias("_rows")))
    per_id = keys.groupBy("id").agg(F.count(F.lit(1)).alias("versions"), F.sum("_rows").alias("rows"))
    top = per_id.orderBy(F.desc("versions"), F.asc("id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("versions"), F.asc("id")))
    return top.select(rank.cast("int").alias("rank"), "id", "versions", "rows")


def daily_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source changes and changed records per UTC day of version time."""
    keys = (_both(spark, folder, "id", "registration_updated_at")
            .where(F.col("id").isNotNull() & F.col("registration_updated_at").isNotNull())
            .select("id", "registration_updated_at").distinct())
    per_id = (keys.groupBy(date_of_epoch("registration_updated_at").alias("day"), "id")
              .agg(F.count(F.lit(1)).alias("_versions")))
    return per_id.groupBy("day").agg(F.sum("_versions").alias("versions"),
                                     F.count(F.lit(1)).alias("records"))


def new_registrations_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Records per UTC day of their earliest known version."""
    first = (_both(spark, folder, "id", "registration_updated_at").where(F.col("id").isNotNull())
             .groupBy("id").agg(F.min("registration_updated_at").alias("_first"))
             .where(F.col("_first").isNotNull()))
    return first.groupBy(date_of_epoch("_first").alias("day")).agg(F.count(F.lit(1)).alias("ids"))


def shared_serials(spark: SparkSession, folder: str) -> DataFrame:
    """Serial numbers registered under more than one record."""
    serial = F.upper(F.regexp_replace("serial", r"^\s+|\s+$", ""))
    pairs = (_both(spark, folder, "id", "serial")
             .where(F.col("id").isNotNull() & F.col("serial").isNotNull())
             .select(serial.alias("serial"), "id")
             .where((F.col("serial") != "") & (F.col("serial") != "UNKNOWN"))
             .distinct())
    return (pairs.groupBy("serial")
            .agg(F.count(F.lit(1)).cast("int").alias("n"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("n") > 1))


def record_timeline(spark: SparkSession, folder: str, record_id: int = FLEET_RECORD) -> DataFrame:
    """Every version of one record over history and crawls, with when it was first seen."""
    history = (read_table(spark, folder, "record_history").where(F.col("id") == record_id)
               .select("registration_updated_at", ingest_date().alias("_day"), F.lit(True).alias("_stored")))
    landed = (read_table(spark, folder, "landing_records").where(F.col("id") == record_id)
              .select("registration_updated_at", parse_run_date("run_date").alias("_day"),
                      F.lit(False).alias("_stored")))
    return (history.unionByName(landed).groupBy("registration_updated_at")
            .agg(F.min("_day").alias("first_seen"), F.max("_stored").alias("in_history"),
                 F.count(F.lit(1)).alias("seen_rows")))


def records_missing_from_crawl(spark: SparkSession, folder: str, run_day: date = date(2024, 4, 8)) -> DataFrame:
    """Records history still serves that the crawl of ``run_day`` no longer returned."""
    history = read_table(spark, folder, "record_history").select(
        "id", "registration_updated_at", "revision_number", "ingest_year", "ingest_month", "ingest_day")
    crawled = (read_table(spark, folder, "landing_records")
               .where(parse_run_date("run_date") == F.lit(run_day)).select("id"))
    current = latest_per_key(history).select("id", "registration_updated_at")
    latest_ingest = (history.where(F.col("id").isNotNull()).groupBy("id")
                     .agg(F.max(ingest_date()).alias("latest_ingest")))
    return (current.join(latest_ingest, ["id"]).join(crawled, ["id"], "left_anti")
            .select("id", "registration_updated_at", "latest_ingest"))
