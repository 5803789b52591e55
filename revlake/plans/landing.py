"""Jobs over the landed crawl rows: dedupe, new versions, data quality, crawl health."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.dates import date_of_epoch, epoch_of_date, parse_run_date
from revlake.functions.text import normalize_name
from revlake.operators import landed as ops
from revlake.operators.versions import dedupe_versions as dedupe_op
from revlake.operators.versions import new_versions as new_versions_op
from revlake.operators.versions import version_occurrences as occurrences_op
from revlake.sources.tables import read_table

# Relative standard deviation of the distinct-count sketches: 1%, so an
# estimate is within 5% of the exact count with overwhelming probability.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Hour of day (UTC) at which a daily crawl starts.
CRAWL_START_HOUR = 2


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_records")


def dedupe_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One landed row per version key: the first by landing position."""
    landed = _landed(spark, folder)
    return dedupe_op(landed).select(*landed.columns)


def new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed versions history lacks: the rows a load would append."""
    rows = new_versions_op(_landed(spark, folder), read_table(spark, folder, "record_history"))
    return rows.select("id", "registration_updated_at", "run_id", "run_date", "listing", "page", "slot", "title")


def version_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """How often each version key was landed, and on how many run days."""
    return occurrences_op(_landed(spark, folder))


def same_version_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Version keys landed with differing content, and which fields differ."""
    return ops.same_version_edits(_landed(spark, folder))


def late_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions landed after a newer version of the same record was known."""
    return ops.late_versions(_landed(spark, folder), read_table(spark, folder, "record_history"))


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows a load cannot store as a proper version, with the reason."""
    return ops.landing_quarantine(_landed(spark, folder))


def primary_key_check(spark: SparkSession, folder: str, run_day: date = date(2024, 4, 8)) -> DataFrame:
    """Keys of one day's landed records that would break the serving primary key."""
    rows = _landed(spark, folder).where(parse_run_date("run_date") == F.lit(run_day))
    return (rows.groupBy(F.col("id").cast("string").alias("id"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("id").isNull() | (F.col("rows") > 1)))


def manufacturer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Manufacturer spellings that differ only in case or white space; blank names share the empty one."""
    spellings = (_landed(spark, folder).where(F.col("manufacturer_name").isNotNull())
                 .groupBy(F.coalesce(normalize_name("manufacturer_name"), F.lit("")).alias("manufacturer"), "manufacturer_name")
                 .agg(F.count(F.lit(1)).alias("_rows")))
    return (spellings.groupBy("manufacturer")
            .agg(F.count(F.lit(1)).cast("int").alias("variants"),
                 F.sort_array(F.collect_list("manufacturer_name")).alias("spellings"),
                 F.sum("_rows").alias("rows"))
            .where(F.col("variants") > 1))


def approx_distinct_ids_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct records per crawl run, with exact row counts."""
    return (_landed(spark, folder).groupBy("run_id")
            .agg(F.approx_count_distinct("id", DISTINCT_RSD).alias("ids"),
                 F.count(F.lit(1)).alias("rows")))


def approx_distinct_versions_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct versions and records per UTC day of version time."""
    rows = _landed(spark, folder).where(F.col("id").isNotNull() & F.col("registration_updated_at").isNotNull())
    return (rows.groupBy(date_of_epoch("registration_updated_at").alias("day"))
            .agg(F.approx_count_distinct(F.xxhash64("id", "registration_updated_at"), DISTINCT_RSD)
                 .alias("versions"),
                 F.approx_count_distinct("id", DISTINCT_RSD).alias("records")))


def approx_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and tail delay from a source change to its landing, per run day."""
    day = parse_run_date("run_date")
    lag = (epoch_of_date(day) + CRAWL_START_HOUR * 3600 - F.col("registration_updated_at")).cast("double")
    rows = (_landed(spark, folder)
            .where(F.col("id").isNotNull() & F.col("registration_updated_at").isNotNull())
            .select(day.alias("run_day"), lag.alias("lag_s")).where(F.col("run_day").isNotNull()))
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy("run_day").agg(q.alias("_q"))
            .select("run_day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_theft_locations(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Stolen locations holding at least ``share`` of landed stolen rows.

    Counts are exact: a partially aggregated group-by is one pass over the
    rows and meets any error bound; the total is one scalar.
    """
    rows = (_landed(spark, folder)
            .where((F.col("status") == "stolen") & F.col("stolen_location").isNotNull())
            .select(F.lower(F.trim("stolen_location")).alias("location")))
    counts = rows.groupBy("location").agg(F.count(F.lit(1)).alias("rows"))
    total = rows.count()
    return counts.where(F.col("rows") >= F.lit(share * total))


def stolen_flag_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per run day, rows whose stolen flag disagrees with the status text."""
    is_stolen = F.coalesce(F.col("status") == "stolen", F.lit(False))
    mismatch = F.col("stolen").isNotNull() & ((F.col("stolen") & ~is_stolen) | (~F.col("stolen") & is_stolen))
    return (_landed(spark, folder).groupBy(parse_run_date("run_date").alias("run_day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("stolen").isNull(), 1)).alias("null_flag"),
                 F.count(F.when(mismatch, 1)).alias("mismatched")))


def crawl_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Records that appeared, disappeared or changed versions between consecutive crawls."""
    return ops.crawl_diff(_landed(spark, folder))


def stale_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl responses that showed an older version than the previous day's crawl."""
    return ops.stale_responses(_landed(spark, folder))


def flapping_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records missing from a crawl that come back on a later one."""
    return ops.flapping_records(_landed(spark, folder))


def daily_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What each day's load reads, drops, repeats and appends."""
    return ops.daily_load_summary(_landed(spark, folder), read_table(spark, folder, "record_history"))


def crawl_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per crawl run: duration and what it landed."""
    runs = read_table(spark, folder, "crawl_runs")
    landed = _landed(spark, folder)
    pages = (landed.groupBy("run_id", "listing", "page").agg(F.count(F.lit(1)).alias("_rows"))
             .groupBy("run_id").agg(F.count(F.lit(1)).alias("pages"), F.sum("_rows").alias("landed_rows")))
    ids = (landed.where(F.col("id").isNotNull()).groupBy("run_id", "id").count()
           .groupBy("run_id").agg(F.count(F.lit(1)).alias("landed_ids")))
    duration = F.floor((F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1_000_000)
    zero = F.lit(0).cast("long")
    return (runs.join(pages, ["run_id"], "left").join(ids, ["run_id"], "left")
            .select("run_id", "status", duration.cast("long").alias("duration_s"),
                    F.coalesce("landed_rows", zero).alias("landed_rows"),
                    F.coalesce("landed_ids", zero).alias("landed_ids"),
                    F.coalesce("pages", zero).alias("pages")))


def crawl_resume_point(spark: SparkSession, folder: str) -> DataFrame:
    """For every listing of a stopped crawl, the page to resume from."""
    stopped = read_table(spark, folder, "crawl_runs").where(F.col("status") == "stopped").select("run_id")
    return (_landed(spark, folder).join(stopped, ["run_id"], "left_semi")
            .groupBy("run_id", "listing")
            .agg(F.max("page").alias("last_page"), F.count(F.lit(1)).alias("landed_rows"))
            .select("run_id", "listing", "last_page", (F.col("last_page") + 1).alias("resume_page"),
                    "landed_rows"))


def run_date_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check the run dates operators typed: zero padding optional, impossible dates rejected."""
    day = parse_run_date("run_date")
    return (read_table(spark, folder, "crawl_runs")
            .select("run_id", "run_date", day.alias("run_day"))
            .select("run_id", "run_date", F.col("run_day").isNotNull().alias("valid"), "run_day",
                    F.year("run_day").alias("ingest_year"), F.month("run_day").alias("ingest_month"),
                    F.dayofmonth("run_day").alias("ingest_day")))


def landing_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Land rows as JSON Lines per run day, then read them back strictly with the declared schema."""
    from revlake.sources.landing import land_json, read_landing
    from revlake.sources.paths import fresh_dir

    landed = _landed(spark, folder)
    path = fresh_dir(spark, "landing")
    land_json(landed, path)
    return read_landing(spark, path, landed.schema)
