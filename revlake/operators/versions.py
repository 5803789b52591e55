"""The version-history operators: dedupe, new versions, numbering, latest.

A *version key* is (key, version).  Null versions equal each other, so they
form one key per record; joins on version keys therefore compare a filled
version plus a null flag, which plain equi-joins (and their hash
partitioning) handle without a null-safe comparison.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.functions.dates import parse_run_date
from revlake.operators.skew import DEFAULT_SKEW, SkewSettings, running_sums, sort_columns
from revlake.spec import DEFAULT_SPEC, HistorySpec

FILLED = "_vfill"
IS_NULL = "_vnull"
CLASS = "_load"
RUN_DAY = "_run_day"
PLACE = "_place"


def _zero(data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.IntegralType, T.FractionalType, T.DecimalType)):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(0).cast("timestamp").cast(data_type)
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    raise TypeError(f"unsupported version type {data_type.simpleString()}")


def with_version_key(df: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Add the filled version and its null flag used to join on version keys."""
    v = F.col(spec.version)
    return df.withColumns({
        FILLED: F.coalesce(v, _zero(df.schema[spec.version].dataType)),
        IS_NULL: v.isNull(),
    })


def version_key(spec: HistorySpec = DEFAULT_SPEC) -> list[str]:
    return [spec.key, FILLED, IS_NULL]


def position_order(spec: HistorySpec = DEFAULT_SPEC) -> list[tuple[str, bool]]:
    """Landing position, ascending: the first landed row wins."""
    return [(c, True) for c in spec.position]


def latest_order(spec: HistorySpec = DEFAULT_SPEC) -> list[tuple[str, bool]]:
    """Newest first: greatest version (null lowest), latest ingest, greatest revision."""
    return [(spec.version, False), *[(c, False) for c in spec.ingest_date], (spec.revision, False)]


def earliest_stored_order(spec: HistorySpec = DEFAULT_SPEC) -> list[tuple[str, bool]]:
    """For a repeated stored version key: earliest ingest, then lowest revision."""
    return [*[(c, True) for c in spec.ingest_date], (spec.revision, True)]


def first_per_key(df: DataFrame, keys: list[str], order: list[tuple[str, bool]]) -> DataFrame:
    """One row per key: the first in ``order`` (nulls lowest).

    Planned as a window group limit, which keeps only the leading row per key
    inside every map task before the shuffle, so a hot key ships at most one
    row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedupe_versions(landed: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """One landed row per version key, the first by landing position."""
    return first_per_key(landed, [spec.key, spec.version], position_order(spec))


def stored_keys(history: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """The version keys of non-null keys in a history (column-pruned)."""
    return with_version_key(
        history.where(F.col(spec.key).isNotNull()).select(spec.key, spec.version), spec
    ).select(*version_key(spec))


def new_versions(landed: DataFrame, history: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Landed rows with a non-null key whose version key history lacks; first by position.

    The anti-join runs first on the filled version key, so the dedupe window
    reuses its partitioning and only unseen rows are ranked.
    """
    batch = with_version_key(landed.where(F.col(spec.key).isNotNull()), spec)
    unseen = batch.join(stored_keys(history, spec), version_key(spec), "left_anti")
    return first_per_key(unseen, version_key(spec), position_order(spec)).drop(FILLED, IS_NULL)


def latest_per_key(history: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """The current row of every non-null key (greatest version, null lowest)."""
    return first_per_key(history.where(F.col(spec.key).isNotNull()), [spec.key], latest_order(spec))


def version_occurrences(landed: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Per version key landed more than once: its rows and distinct run days."""
    return (landed.where(F.col(spec.key).isNotNull())
            .groupBy(spec.key, spec.version)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(parse_run_date(spec.run_date)).cast("int").alias("run_days"))
            .where(F.col("rows") > 1))


def plan_load(stored: DataFrame, landed: DataFrame, run_days: list[date],
              spec: HistorySpec = DEFAULT_SPEC, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Rows appended by loading the batches of ``run_days``, in order, onto ``stored``.

    Equivalent to loading one day after another: a version key is appended
    at the first day it is landed unless stored before; its row is the first
    of that day by landing position; its revision number counts the distinct
    versions of its key, null lowest, that are <= its own among those stored
    before or landed up to that day.  The whole range is computed in one
    pass: every version key gets the index of the load that first sees it
    (0 = already stored), and per key one running count per load index
    answers every day's numbering at once.

    ``landed`` must carry the landing position and run date columns.
    Returns the record fields (landed columns minus landing columns) and the
    bookkeeping columns.
    """
    days = sorted(set(run_days))
    if not days:
        raise ValueError("no run days to load")
    index = F.create_map(*[x for i, d in enumerate(days, start=1) for x in (F.lit(d), F.lit(i))])
    day = parse_run_date(spec.run_date)
    batch = (landed.where(F.col(spec.key).isNotNull())
             .withColumn(RUN_DAY, day)
             .withColumn(CLASS, F.element_at(index, F.col(RUN_DAY)))
             .where(F.col(CLASS).isNotNull()))

    # Narrow pass: the first load index of every version key, stored ones at 0.
    keys = (stored.where(F.col(spec.key).isNotNull())
            .select(spec.key, spec.version, F.lit(0).alias(CLASS))
            .unionByName(batch.select(spec.key, spec.version, CLASS))
            .groupBy(spec.key, spec.version)
            .agg(F.min(CLASS).alias(CLASS)))
    counts = {f"_seen{j}": F.when(F.col(CLASS) == j, 1).otherwise(0) for j in range(len(days) + 1)}
    ranked = running_sums(keys, [spec.key], [(spec.version, True)], counts, skew,
                          stored.select(spec.key).union(batch.select(spec.key)).where(F.col(spec.key).isNotNull()))
    revision = sum(F.when(F.col(CLASS) >= j, F.col(f"_seen{j}")).otherwise(0) for j in range(len(days) + 1))
    fresh = with_version_key(
        ranked.where(F.col(CLASS) >= 1).select(spec.key, spec.version, revision.cast("int").alias(spec.revision)),
        spec).drop(spec.version)

    # The first row of each key's first day is found by its position alone, so no task sorts whole records.
    order = [(CLASS, True), *position_order(spec)]
    place = F.struct(*version_key(spec), CLASS, *spec.position)
    first = first_per_key(with_version_key(batch, spec).select(*version_key(spec), CLASS, *spec.position), version_key(spec), order)
    wanted = first.join(fresh, version_key(spec), "inner").select(place.alias(PLACE), spec.revision)

    # Wide pass: only the rows at these positions; copies of a row share its position.
    rows = with_version_key(batch, spec).drop(spec.revision).withColumn(PLACE, place)
    appended = first_per_key(rows.join(wanted.hint("shuffle_hash"), PLACE, "inner"), version_key(spec), order)
    record = [c for c in landed.columns if c not in spec.landing_columns and c not in spec.bookkeeping]
    return appended.select(
        *record,
        F.col(spec.revision),
        F.year(RUN_DAY).alias(spec.ingest_date[0]),
        F.month(RUN_DAY).alias(spec.ingest_date[1]),
        F.dayofmonth(RUN_DAY).alias(spec.ingest_date[2]),
    )
