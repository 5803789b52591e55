"""A whole crawl of a live registry API: list, fetch details, land per run day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions import jsonfn
from revlake.operators.crawl import DETAIL_RECORD, CrawlFailed
from revlake.sources.api import RetryPolicy, Transport, fetch_details, http_transport, read_listing
from revlake.sources.landing import land_json, read_landing
from revlake.sources.paths import fresh_dir


def collect_live(spark: SparkSession, listing_url: str, detail_template: str, landing_path: str,
                 run_id: int, run_date: str, listing: str = "stolenness=all", partitions: int = 4,
                 fetchers: int = 16, transport: Transport = http_transport,
                 policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Crawl the API into the landing folder of ``run_date`` and return the landed rows.

    Listing pages are read by ``partitions`` parallel tasks, details by
    ``fetchers`` tasks with bounded retries.  The responses are saved before
    anything is derived from them, so each record is fetched once.  The complete
    pages, up to the first that lists a record without a usable detail, then replace
    an earlier landing of that day.  If there is such a page, :class:`CrawlFailed`
    names it and those of its URLs that failed: resume there.
    """
    params = dict(p.split("=", 1) for p in listing.split("&") if "=" in p)
    entries = read_listing(spark, listing_url, partitions=partitions, params=params,
                           transport=transport, policy=policy)
    details = fetch_details(entries, detail_template, partitions=fetchers, transport=transport, policy=policy)
    responses = fresh_dir(spark, "responses")
    details.write.parquet(responses)
    fetched = (spark.read.schema(details.schema).parquet(responses)
               .select("*", F.expr("try_parse_json(body)").alias("_j")))
    usable = jsonfn.is_object(F.expr("_j:bike"))
    stop = fetched.where(~usable).agg(F.min("page")).first()[0]
    complete = fetched if stop is None else fetched.where(F.col("page") < stop)
    records = complete.select(
        F.lit(run_id).cast("long").alias("run_id"), F.lit(run_date).alias("run_date"),
        F.lit(listing).alias("listing"), "page", F.col("position").alias("slot"),
        *jsonfn.record_fields(F.col("_j"), DETAIL_RECORD))
    land_json(records, landing_path)
    if stop is not None:
        failed = fetched.where(~usable & (F.col("page") == stop)).orderBy("position").select("request_url").collect()
        raise CrawlFailed(f"crawl stopped at page {stop}: no usable detail from {', '.join(row[0] for row in failed)}")
    return read_landing(spark, landing_path, records.schema)
