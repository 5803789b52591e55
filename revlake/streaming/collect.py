"""Landed records from API responses as they arrive.

Listing pages and details are two streams.  Their join keeps each side in its
state until the other arrives, so a record appears in the same batch as the later of the
two.  Repeated requests give several matches of one entry; a page may also turn out to
lie behind the listing's end.  Readers therefore pick the matches that count, by
the same rules as for a finished crawl.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlake.functions import jsonfn
from revlake.operators.crawl import DETAIL_RECORD, LISTING, PAGE_KEY, listing_ends, with_usable
from revlake.operators.versions import first_per_key


def response_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 100) -> DataFrame:
    """Arriving responses (Parquet files), oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def page_sizes(pages: DataFrame) -> DataFrame:
    """How many records each successful listing answer lists, null if it cannot be read."""
    bikes = jsonfn.get(jsonfn.parsed(), "$.bikes", "array<variant>")
    return pages.where(F.col("status_code") == 200).select(*PAGE_KEY, "attempt", F.size(bikes).alias("records"))


def matched_records(pages: DataFrame, details: DataFrame, patience: str = "1 day") -> DataFrame:
    """Every listed entry with each usable detail of it, whichever of the two streams brings its part first.

    A page and a detail match if they were requested within ``patience`` of each
    other; the state forgets what is older than that, so it does not grow with the crawls.
    """
    bikes = jsonfn.get(jsonfn.parsed(), "$.bikes", "array<variant>")
    entries = (pages.where(F.col("status_code") == 200).withWatermark("requested_at", patience)
               .select(*PAGE_KEY, "run_date", F.col("attempt").alias("page_attempt"), F.col("requested_at").alias("listed_at"),
                       F.posexplode(bikes).alias("slot", "_bike"))
               .withColumn("bike_id", jsonfn.get(F.col("_bike"), "$.id", "bigint")).drop("_bike"))
    found = (with_usable(details).where("_usable").withWatermark("requested_at", patience)
             .select(*(F.col(name).alias(f"_{name}") for name in (*PAGE_KEY, "bike_id")),
                     F.col("attempt").alias("detail_attempt"), F.col("requested_at").alias("fetched_at"),
                     F.struct(*jsonfn.record_fields(jsonfn.parsed(), DETAIL_RECORD)).alias("record")))
    same = [F.col(name) == F.col(f"_{name}") for name in (*PAGE_KEY, "bike_id")]
    near = F.expr(f"fetched_at BETWEEN listed_at - INTERVAL {patience} AND listed_at + INTERVAL {patience}")
    return (entries.join(found, [*same, near])
            .select("run_id", "run_date", "listing", "page", "slot", "page_attempt", "detail_attempt", "record"))


def start_collecting(pages: DataFrame, details: DataFrame, store: str, checkpoint: str,
                     patience: str = "1 day") -> list[StreamingQuery]:
    """Append matches and page sizes to the folder ``store`` as responses arrive, until none are left."""
    parts = {"matches": matched_records(pages, details, patience), "pages": page_sizes(pages)}
    return [rows.writeStream.format("parquet").option("path", f"{store}/{name}")
            .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
            for name, rows in parts.items()]


def records_so_far(spark: SparkSession, store: str) -> DataFrame:
    """The landed records that the responses so far give.

    Of each page the last successful answer counts, of each entry the first usable
    detail, and of each listing the pages before the first one that is empty or missing.
    """
    pages = first_per_key(spark.read.parquet(f"{store}/pages"), PAGE_KEY, [("attempt", False)])
    ends = listing_ends(pages.select(*LISTING), pages.where("records > 0"))
    good = (pages.join(ends, LISTING).where(F.col("page") < F.col("end"))
            .select(*PAGE_KEY, F.col("attempt").alias("page_attempt")))
    matches = spark.read.parquet(f"{store}/matches").join(good, [*PAGE_KEY, "page_attempt"], "left_semi")
    return (first_per_key(matches, [*PAGE_KEY, "slot"], [("detail_attempt", True)])
            .select("run_id", "run_date", "listing", "page", "slot", "record.*"))
