"""Daily loads: landed batches appended onto the versioned history."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.dates import parse_run_date_text
from revlake.operators.skew import DEFAULT_SKEW, SkewSettings
from revlake.operators.versions import plan_load
from revlake.sources.history import (
    align_to,
    append_history,
    history_or_empty,
    history_schema,
)
from revlake.sources.paths import fresh_dir
from revlake.sources.tables import read_table
from revlake.spec import DEFAULT_SPEC, HistorySpec

log = logging.getLogger(__name__)

# Most run days computed in one pass; longer ranges load in consecutive passes.
DAYS_PER_PASS = 31


@dataclass
class LoadResult:
    """What a load did: the days it loaded and the null-key rows it dropped."""

    days: list[date]
    null_ids: dict[date, int]


def run_days_of(landed: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> dict[date, int]:
    """The run days of a landed DataFrame, each with its rows of null key.

    Raises ``ValueError`` on a typed date that is not a real year-month-day
    date; nothing has been written at that point.  There is one group per
    typed run date, so the collected result is small.
    """
    typed = (landed.groupBy(spec.run_date)
             .agg(F.count(F.when(F.col(spec.key).isNull(), 1)).alias("null_ids"))
             .collect())
    days: dict[date, int] = {}
    bad = []
    for row in typed:
        day = parse_run_date_text(row[0])
        if day is None:
            bad.append(str(row[0]))
        else:
            days[day] = days.get(day, 0) + row["null_ids"]
    if bad:
        raise ValueError(f"impossible run date(s): {', '.join(sorted(bad))}")
    return days


def landed_on(landed: DataFrame, day: date, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """The rows landed on ``day``, found by its typed dates, so that a scan parses no date and can skip other days."""
    typed = [row[0] for row in landed.select(spec.run_date).distinct().collect()]
    return landed.where(F.col(spec.run_date).isin([text for text in typed if parse_run_date_text(text) == day]))


def load_landed(spark: SparkSession, landed: DataFrame, history_path: str,
                stored: DataFrame | None = None, spec: HistorySpec = DEFAULT_SPEC,
                skew: SkewSettings = DEFAULT_SKEW) -> LoadResult:
    """Load every run day of ``landed``, in date order, onto the history at ``history_path``.

    ``stored`` is history that lies elsewhere; what ``history_path`` holds
    already is always part of the history too.  Rows are matched to the
    stored schema by name and a type that cannot be kept fails before any
    write.  Loading a day again, also after a load that stopped between two
    passes, appends nothing more.
    """
    nulls = run_days_of(landed, spec)
    days = sorted(nulls)
    record = history_schema(landed.schema, spec)
    for d in days:
        if nulls.get(d):
            log.info("load %s: dropped %d rows with a null %s", d, nulls[d], spec.key)
    for start in range(0, len(days), DAYS_PER_PASS):
        chunk = days[start:start + DAYS_PER_PASS]
        known = history_or_empty(spark, history_path, record)
        if stored is not None:
            known = stored.unionByName(known, allowMissingColumns=True)
        append_history(align_to(plan_load(known, landed, chunk, spec, skew), known.schema), history_path, spec)
    return LoadResult(days, {d: nulls.get(d, 0) for d in days})


def ingested_on(history: DataFrame, days: list[date], spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """The rows of ``history`` that were first stored on one of ``days``, read from their folders only."""
    y, m, d = (F.col(c) for c in spec.ingest_date)
    cond = F.lit(False)
    for day in days:
        cond = cond | ((y == day.year) & (m == day.month) & (d == day.day))
    return history.where(cond)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build history from nothing by loading every landed run day in date order."""
    landed = read_table(spark, folder, "landing_records")
    path = fresh_dir(spark, "initial_load")
    load_landed(spark, landed, path)
    return history_or_empty(spark, path, history_schema(landed.schema))


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the unseen versions of every landed run day onto the stored history.

    Returns only the appended rows, read back from the folder they were
    appended to; none if every version is stored already.
    """
    landed = read_table(spark, folder, "landing_records")
    stored = read_table(spark, folder, "record_history")
    path = fresh_dir(spark, "incremental_load")
    load_landed(spark, landed, path, stored=stored)
    return history_or_empty(spark, path, stored.schema).select(*stored.columns)
