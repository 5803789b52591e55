"""Physical plans: pruned history scans, map-side top-1, no nested-loop joins."""

from __future__ import annotations

from datetime import date

from revlake.operators.versions import latest_per_key, new_versions, plan_load
from revlake.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_reads_only_key_columns_of_history(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    stored = read_table(spark, folder, "record_history")
    landed = read_table(spark, folder, "landing_records")
    plan = plan_text(plan_load(stored, landed, [date(2024, 4, 1), date(2024, 4, 2)]))
    history_scans = [line for line in plan.splitlines() if "record_history" in line and "ReadSchema" in line]
    assert history_scans
    for line in history_scans:
        schema = line.split("ReadSchema: ")[1]
        assert "title" not in schema and "description" not in schema
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_latest_per_key_limits_before_the_shuffle(spark, data_dir):
    history = read_table(spark, str(data_dir / "sf0.001"), "record_history")
    plan = plan_text(latest_per_key(history))
    assert plan.count("WindowGroupLimit") >= 1


def test_new_versions_is_an_anti_join(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    plan = plan_text(new_versions(read_table(spark, folder, "landing_records"),
                                  read_table(spark, folder, "record_history")))
    assert "LeftAnti" in plan and "NestedLoop" not in plan
