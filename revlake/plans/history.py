"""Jobs over the stored history: audits, sequences, snapshots and reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlake.functions.dates import date_of_epoch, ingest_date, timestamp_of_epoch
from revlake.functions.text import clean_label, normalize_name
from revlake.operators import sequences
from revlake.operators.snapshots import as_known_on, as_of_time
from revlake.operators.versions import latest_per_key
from revlake.sources.history import append_history, read_history
from revlake.sources.paths import fresh_dir
from revlake.sources.tables import read_table


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_history")


def _current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Current row per record, reading only the columns a report needs."""
    keep = ["id", "registration_updated_at", "revision_number", "ingest_year", "ingest_month",
            "ingest_day", *columns]
    return latest_per_key(_history(spark, folder).select(*dict.fromkeys(keep)))


def revision_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free revision positions on read, beside the stored numbers."""
    return sequences.revision_positions(_history(spark, folder))


def revision_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose stored revision numbers repeat or skip."""
    return sequences.revision_conflicts(_history(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How records move between statuses across consecutive versions."""
    return sequences.status_transitions(_history(spark, folder))


def field_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Field-by-field changes between consecutive stored versions."""
    return sequences.field_change_log(_history(spark, folder))


def version_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored versions as validity intervals with a current flag."""
    return sequences.validity_intervals(_history(spark, folder))


def theft_recovery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, hours from its first stolen version to the next recovered one."""
    rows = (_history(spark, folder)
            .where(F.col("id").isNotNull() & F.col("registration_updated_at").isNotNull())
            .select("id", "registration_updated_at", "status"))
    stolen = (rows.where(F.col("status") == "stolen").groupBy("id")
              .agg(F.min("registration_updated_at").alias("_stolen")))
    recovered = (rows.where(F.col("status") == "recovered").join(stolen, ["id"])
                 .where(F.col("registration_updated_at") > F.col("_stolen"))
                 .groupBy("id", "_stolen").agg(F.min("registration_updated_at").alias("_recovered")))
    return recovered.select(
        "id", timestamp_of_epoch("_stolen").alias("stolen_at"),
        timestamp_of_epoch("_recovered").alias("recovered_at"),
        ((F.col("_recovered") - F.col("_stolen")) / 3600.0).alias("hours"))


def stolen_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Currently stolen records per theft location, spellings merged."""
    current = _current(spark, folder, "status", "stolen_location")
    return (current.where(F.col("status") == "stolen")
            .groupBy(clean_label("stolen_location").alias("location"))
            .agg(F.count(F.lit(1)).alias("stolen")))


def manufacturer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Registered and currently stolen records per manufacturer, spelling variants merged."""
    current = _current(spark, folder, "status", "manufacturer_name")
    return (current.groupBy(normalize_name("manufacturer_name").alias("manufacturer"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("status") == "stolen", 1)).alias("stolen")))


def top_manufacturers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` manufacturers with the most current records."""
    counts = manufacturer_counts(spark, folder).where(F.col("manufacturer").isNotNull())
    top = counts.orderBy(F.desc("records"), F.asc("manufacturer")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("records"), F.asc("manufacturer")))
    return top.select(rank.cast("int").alias("rank"), "manufacturer", "records")


def versions_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """How many records have one, two or more stored versions."""
    keys = (_history(spark, folder).where(F.col("id").isNotNull())
            .groupBy("id", "registration_updated_at").count())
    per_id = keys.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("versions"))
    return per_id.groupBy("versions").agg(F.count(F.lit(1)).alias("ids"))


def cycle_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Current records per type of cycle, with each type's share.

    The share's denominator sums the per-type counts, one row per type.
    """
    counts = (_current(spark, folder, "type_of_cycle").groupBy("type_of_cycle")
              .agg(F.count(F.lit(1)).alias("records")))
    return counts.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy()))


def stolen_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Currently stolen records binned into one-degree cells of their theft coordinates."""
    current = _current(spark, folder, "status", "stolen_record")
    lat, lon = F.col("stolen_record.latitude"), F.col("stolen_record.longitude")
    return (current.where((F.col("status") == "stolen") & lat.isNotNull() & lon.isNotNull())
            .groupBy(F.floor(lat).cast("int").alias("lat_cell"), F.floor(lon).cast("int").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("stolen")))


def frame_color_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current records per frame colour, each colour once per record."""
    current = _current(spark, folder, "frame_colors")
    colors = (current.select("id", F.explode("frame_colors").alias("_c"))
              .select("id", clean_label("_c").alias("color")).where(F.col("color").isNotNull())
              .distinct())
    return colors.groupBy("color").agg(F.count(F.lit(1)).alias("records"))


def snapshot_as_of_time(spark: SparkSession, folder: str, epoch_seconds: int = 1710460800) -> DataFrame:
    """Every record as it stood at a source time (default 2024-03-15 00:00 UTC)."""
    history = _history(spark, folder).select("id", "registration_updated_at", "status", "stolen", "title",
                                             "revision_number", "ingest_year", "ingest_month", "ingest_day")
    return as_of_time(history, epoch_seconds).select("id", "registration_updated_at", "status", "stolen",
                                                     "title", "revision_number")


def snapshot_as_known_on(spark: SparkSession, folder: str, day: date = date(2024, 3, 15)) -> DataFrame:
    """The snapshot as known after the load of ``day``."""
    history = _history(spark, folder).select("id", "registration_updated_at", "status", "title",
                                             "revision_number", "ingest_year", "ingest_month", "ingest_day")
    return as_known_on(history, day).select("id", "registration_updated_at", "status", "title",
                                            "revision_number", ingest_date().alias("ingest_date"))


def snapshot_diff(spark: SparkSession, folder: str, before: date = date(2024, 3, 10),
                  after: date = date(2024, 3, 31)) -> DataFrame:
    """Records added, changed or unchanged between the snapshots known on two days."""
    history = _history(spark, folder).select("id", "registration_updated_at", "revision_number",
                                             "ingest_year", "ingest_month", "ingest_day")
    old = as_known_on(history, before).select("id", F.col("registration_updated_at").alias("old_version"),
                                              F.lit(True).alias("_old"))
    new = as_known_on(history, after).select("id", F.col("registration_updated_at").alias("new_version"),
                                             F.lit(True).alias("_new"))
    both = old.join(new, ["id"], "full")
    change = (F.when(F.col("_old").isNull(), "added")
              .when(~F.col("old_version").eqNullSafe(F.col("new_version")), "changed")
              .otherwise("unchanged"))
    return both.select("id", "old_version", "new_version", change.alias("change"))


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of broken keys, numbering and partition values, one row per check."""
    history = _history(spark, folder)
    day = ingest_date()
    version_day = date_of_epoch("registration_updated_at")
    counts = history.agg(
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_id"),
        F.count(F.when(F.col("revision_number") < 1, 1)).alias("revision_below_one"),
        F.count(F.when(day.isNull(), 1)).alias("bad_ingest_date"),
        F.count(F.when(F.col("registration_updated_at").isNotNull() & (day < version_day), 1))
        .alias("ingest_before_version"))
    repeated = (history.where(F.col("id").isNotNull()).groupBy("id", "registration_updated_at")
                .agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
                .agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows")))
    checks = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).alias("rows"))
        for c in ("null_id", "revision_below_one", "bad_ingest_date", "ingest_before_version")])).alias("c"))
    return (checks.select("c.check", "c.rows")
            .unionByName(repeated.select(F.lit("repeated_version_key").alias("check"), "rows")))


def ingest_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a source change to the load that first stored it."""
    rows = _history(spark, folder).where(F.col("id").isNotNull() & F.col("registration_updated_at").isNotNull())
    lag = F.datediff(ingest_date(), date_of_epoch("registration_updated_at"))
    return rows.groupBy(lag.cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("versions"))


def history_partition_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store history under ingest-date folders and read it back with merged schemas."""
    history = _history(spark, folder)
    path = fresh_dir(spark, "history_roundtrip")
    append_history(history, path)
    return read_history(spark, path).select(*history.columns)
