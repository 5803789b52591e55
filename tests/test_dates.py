"""Typed run dates, in columns and in Python."""

from __future__ import annotations

from revlake.functions.dates import parse_run_date, parse_run_date_text

TYPED = ["2024-4-1", "2024-04-01", " \t2024-4-1\n", "2024-2-29", "2023-2-29", "2023-13-45", "2024-0-1", "2024-4", "2024",
         "+2024-4-1", "12024-4-1", "2024-004-1", "2024-4-1T10", "2024-4-1 x", "2024/4/1", "\x002024-4-1", "today", "", None]


def test_a_column_holds_the_same_dates_as_python_finds(spark):
    rows = spark.createDataFrame([(text,) for text in TYPED], "text string").select("text", parse_run_date("text")).collect()
    assert [(text, day) for text, day in rows] == [(text, parse_run_date_text(text)) for text in TYPED]


def test_a_row_costs_one_pattern_match(spark):
    rows = spark.createDataFrame([("2024-4-1",)], "text string").select(parse_run_date("text").alias("day"))
    plan = rows._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("rlike") == 1 and "regexp_" not in plan
