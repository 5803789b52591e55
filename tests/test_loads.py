"""Loads: the three-day golden case, replays, null keys, dates and type drift."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import types as T

from revlake.functions.dates import parse_run_date_text
from revlake.operators.skew import SkewSettings
from revlake.operators.versions import plan_load
from revlake.plans import loads
from revlake.plans.loads import landed_on, load_landed

SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("run_date", T.StringType()),
    T.StructField("listing", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("slot", T.IntegerType()), T.StructField("id", T.LongType()),
    T.StructField("registration_updated_at", T.LongType()), T.StructField("title", T.StringType()),
])

# Three daily batches: (run date, seq, id, version, title).  Made up for the test.
GOLDEN = [
    ("2023-2-27", 1, 1, 100, "a"), ("2023-2-27", 2, 1, 300, "c"), ("2023-2-27", 3, 2, 100, "x"),
    ("2023-2-27", 4, 2, 100, "x"), ("2023-2-27", 5, 2, 200, "y"), ("2023-2-27", 6, 3, None, "n"),
    ("2023-2-27", 7, None, 100, "o1"),
    ("2023-2-28", 8, 1, 300, "c2"), ("2023-2-28", 9, 1, 200, "b"), ("2023-2-28", 10, 2, 200, "y"),
    ("2023-2-28", 11, 3, None, "n"), ("2023-2-28", 12, 3, 50, "m"), ("2023-2-28", 13, 4, 100, "p"),
    ("2023-2-28", 14, 4, 100, "p2"), ("2023-2-28", 15, None, 200, "o2"),
    ("2023-3-1", 16, 1, 400, "d"), ("2023-3-1", 17, 2, 300, "z"), ("2023-3-1", 18, 5, None, "q"),
]
# Stored revision numbers after the three loads; unstored rows are absent.
EXPECTED = {(1, 100): 1, (1, 300): 2, (2, 100): 1, (2, 200): 2, (3, None): 1,
            (1, 200): 2, (3, 50): 2, (4, 100): 1, (1, 400): 4, (2, 300): 3, (5, None): 1}


def landed(spark, rows):
    return spark.createDataFrame([(900, d, "all", 1, seq, i, v, t) for d, seq, i, v, t in rows], SCHEMA)


def test_split_hot_keys_number_the_same(spark):
    """Cutting a hot key into ranges gives the same revision numbers."""
    rows = [("2024-4-1" if v % 3 else "2024-4-2", v, 7, (v * 37) % 500, f"t{v}") for v in range(400)]
    rows += [("2024-4-1", 1000 + i, i, 10, "x") for i in range(5)]
    batch = landed(spark, rows)
    empty = spark.createDataFrame([], "id bigint, registration_updated_at bigint")
    days = [date(2024, 4, 1), date(2024, 4, 2)]

    def numbers(skew):
        out = plan_load(empty, batch, days, skew=skew)
        return sorted(tuple(r) for r in out.select("id", "registration_updated_at", "revision_number",
                                                   "ingest_day").collect())

    whole = numbers(SkewSettings(rows_per_split=10**9))
    split = numbers(SkewSettings(rows_per_split=20))
    assert whole == split and len(whole) == 405


def test_run_dates():
    assert parse_run_date_text("2023-2-27") == parse_run_date_text("2023-02-27") == date(2023, 2, 27)
    assert parse_run_date_text("2023-13-45") is None
    assert parse_run_date_text("2024-02-30") is None


def test_impossible_run_date_fails_before_writing(spark, tmp_path):
    path = tmp_path / "history"
    with pytest.raises(ValueError, match="2023-13-45"):
        load_landed(spark, landed(spark, [("2023-13-45", 1, 1, 1, "a")]), str(path))
    assert not path.exists()


def test_run_date_between_tabs():
    assert parse_run_date_text("\t2024-4-1\n") == date(2024, 4, 1)


def test_a_day_is_found_by_its_typed_dates(spark):
    typed = ["2024-4-1", " 2024-04-01", "2024-04-1", "2024-4-2", "2024-14-1", None]
    landed = spark.createDataFrame([*enumerate(typed)], "id long, run_date string")
    assert sorted(row["id"] for row in landed_on(landed, date(2024, 4, 1)).collect()) == [0, 1, 2]
    assert landed_on(landed, date(2024, 4, 3)).count() == 0


def test_no_load_sorts_whole_records_to_find_first_rows(spark):
    """Texts of landed rows reach the join with the new versions before any ranking."""
    empty = spark.createDataFrame([], "id bigint, registration_updated_at bigint")
    plan = plan_load(empty, landed(spark, GOLDEN).where("slot > 0"), [date(2023, 2, 27)])._jdf.queryExecution().optimizedPlan()

    def nearest(node, above=None):
        name = node.nodeName()
        above = name if name in ("Join", "WindowGroupLimit", "Window") else above
        below = [node.children().apply(number) for number in range(node.children().size())]
        if not below:
            return [above] if "title" in node.output().mkString() else []
        # A column that the parent does not ask for is not carried along.
        return [found for child in below if "title" in child.output().mkString() for found in nearest(child, above)]

    assert nearest(plan) == ["Join"]
