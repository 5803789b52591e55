"""Ordered-version operators agree with and without hot-key splitting."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from revlake.operators import sequences
from revlake.operators.skew import SkewSettings, neighbour, running_sums, split_hot
from revlake.operators.versions import plan_load

WHOLE = SkewSettings(rows_per_split=10**9)
SPLIT = SkewSettings(rows_per_split=15)


def history(spark):
    # A hot record (id 1) with 120 versions, a null version and repeated keys; made up for the test.
    rows = [(1, v * 10, ["registered", "stolen", "recovered"][v % 3], f"t{v}", 1, 2024, 3, 1 + v % 20)
            for v in range(120)]
    rows += [(1, None, "registered", "n", 1, 2024, 3, 1), (1, 50, "stolen", "dup", 2, 2024, 3, 25)]
    rows += [(2, 5, "stolen", "a", 1, 2024, 3, 1), (2, 9, "recovered", "b", 2, 2024, 3, 2),
             (None, 1, "stolen", "c", 1, 2024, 3, 1)]
    return spark.createDataFrame(rows, "id bigint, registration_updated_at bigint, status string, title string, "
                                       "revision_number int, ingest_year int, ingest_month int, ingest_day int")


def collected(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_transitions_same_when_split(spark):
    h = history(spark)
    assert collected(sequences.status_transitions(h, skew=WHOLE)) == collected(
        sequences.status_transitions(h, skew=SPLIT))


def test_intervals_same_when_split(spark):
    h = history(spark)
    whole = collected(sequences.validity_intervals(h, skew=WHOLE))
    assert whole == collected(sequences.validity_intervals(h, skew=SPLIT))
    assert len(whole) == 123


def test_positions_gap_free(spark):
    h = history(spark)
    split = sequences.revision_positions(h, skew=SPLIT)
    assert collected(split) == collected(sequences.revision_positions(h, skew=WHOLE))
    per_id = split.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("m"),
                                     F.count_distinct("position").alias("d")).collect()
    assert all(r["n"] == r["m"] == r["d"] for r in per_id)


@pytest.mark.parametrize("kind", ["long", "string", "date", "timestamp"])
def test_a_hot_record_is_cut_evenly_whatever_the_version(spark, kind):
    """One version lies far before all others; ranges by value would leave the rest together."""
    day = F.when(F.col("id") == 0, F.lit(-20_000)).otherwise(F.col("id"))
    version = {"long": day * 86_400, "string": F.date_from_unix_date(day.cast("int")).cast("string"),
               "date": F.date_from_unix_date(day.cast("int")), "timestamp": F.timestamp_seconds(day * 86_400)}[kind]
    rows = spark.range(4000).select(F.lit(7).alias("key"), version.alias("version"), "id").union(
        spark.range(3).select(F.lit(8), F.lit(None).cast(kind), "id"))
    order = [("version", True), ("id", True)]
    settings = SkewSettings(rows_per_split=500)
    _, hot = split_hot(rows, ["key"], order, settings)
    sizes = [row["count"] for row in hot.groupBy("_split").count().collect()]
    assert len(sizes) >= 7 and max(sizes) < 1000
    found = running_sums(rows, ["key"], order, {"place": F.lit(1)}, settings)
    assert found.where("place <> id + 1").count() == 0 and found.count() == 4003
    near = neighbour(rows, ["key"], order, ["id"], "lead", "next_", settings)
    assert near.where("next_id = id + 1").count() == 3999 + 2 and near.where("next_id is null").count() == 2


def test_text_versions_load_and_number(spark):
    landed = spark.createDataFrame([(1, "2024-4-1", "all", 1, n, 5, f"2024-01-{n:02}T00:00:00Z") for n in range(1, 29)],
                                   "run_id long, run_date string, listing string, page int, slot int, id long, registration_updated_at string")
    stored = spark.createDataFrame([(5, None), (5, "2024-01-03T12:00:00Z")], "id long, registration_updated_at string")
    for settings in (WHOLE, SPLIT):
        found = plan_load(stored, landed, [date(2024, 4, 1)], skew=settings).orderBy("registration_updated_at").collect()
        assert [row["revision_number"] for row in found] == [2, 3, 4, *range(6, 31)]
