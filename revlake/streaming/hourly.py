"""Changes per hour of version time over the landing stream, closed by a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlake.sources.landing import DAY_FOLDER


def _per_hour(changes: DataFrame) -> DataFrame:
    """Versions and records per hour of ``version_time``."""
    hourly = (changes.groupBy(F.window("version_time", "1 hour").alias("hour"))
              .agg(F.count(F.lit(1)).alias("versions"), F.approx_count_distinct("id").alias("records")))
    return hourly.select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"),
                         "versions", "records")


def hourly_changes_stream(spark: SparkSession, landing_path: str, schema: T.StructType, output_path: str,
                          checkpoint: str, watermark: str = "7 days") -> StreamingQuery:
    """Count distinct version keys per hour of version time as landing files stream in.

    Versions arrive long after the source changed them, so the watermark is
    on version time: an hour is closed, written once and never updated when
    the greatest version seen passes its end by ``watermark``; rows for a
    closed hour are dropped.  Repeated landings of one version key within the
    watermark count once.
    """
    rows = (spark.readStream.schema(T.StructType(schema.fields + [T.StructField(DAY_FOLDER, T.StringType())]))
            .option("maxFilesPerTrigger", 64).option("pathGlobFilter", "*.json")
            .option("basePath", landing_path)
            .json(f"{landing_path.rstrip('/')}/{DAY_FOLDER}=*"))
    changes = (rows.where(F.col("id").isNotNull() & F.col("registration_updated_at").isNotNull())
               .select("id", "registration_updated_at",
                       F.timestamp_seconds("registration_updated_at").alias("version_time"))
               .withWatermark("version_time", watermark)
               .dropDuplicatesWithinWatermark(["id", "registration_updated_at"]))
    return (_per_hour(changes).writeStream.outputMode("append").format("parquet")
            .option("path", output_path).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def hourly_changes_so_far(spark: SparkSession, output_path: str, checkpoint: str) -> DataFrame:
    """The closed hours that the stream wrote and, with ``is_open`` true, those it still counts.

    The versions of open hours are read from the stream's own state, as of its last
    finished batch.
    """
    closed = spark.read.parquet(output_path)
    kept = (spark.read.format("state-metadata").load(checkpoint)
            .where("operatorName = 'dedupeWithinWatermark'").select("operatorId").first())
    if kept is None:
        return closed.withColumn("is_open", F.lit(False))
    state = spark.read.format("statestore").option("operatorId", kept["operatorId"]).load(checkpoint).select("key.*")
    seen = state.withColumn("version_time", F.timestamp_seconds("registration_updated_at"))
    still_open = _per_hour(seen).join(closed, "hour_start", "left_anti")
    return closed.withColumn("is_open", F.lit(False)).unionByName(still_open.withColumn("is_open", F.lit(True)))
