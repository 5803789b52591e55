"""Per-key ordered computations that stay balanced when one key is huge.

A window partitioned by a key sends all rows of that key to one task.  Where a key
has very many rows (a fleet record re-stamped all day, say), its rows are sorted
into ranges of about equal size first.  Each range is computed by itself, and a
small table with one row for each range carries sums or end rows from one range to
the next.  Any type that Spark can sort will do.

Finding such keys costs one count over the key column.  Most tables have none; then
the plan is the plain window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake.sources.paths import kept

SPLIT = "_split"


@dataclass(frozen=True)
class SkewSettings:
    """When keys are split: one with more than ``rows_per_split`` rows is cut into ranges of about that size."""

    rows_per_split: int = 2_000_000


DEFAULT_SKEW = SkewSettings()


def sort_columns(order: list[tuple[str, bool]], reverse: bool = False) -> list[Column]:
    """Sort columns for ``(name, ascending)`` pairs, nulls always lowest.

    Ascending puts nulls first and descending puts them last, so reversing an
    order keeps nulls at the low end.
    """
    out = []
    for name, ascending in order:
        up = ascending != reverse
        out.append(F.col(name).asc_nulls_first() if up else F.col(name).desc_nulls_last())
    return out


def split_hot(df: DataFrame, keys: list[str], order: list[tuple[str, bool]], settings: SkewSettings = DEFAULT_SKEW,
              counted: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """``df`` with ``_split``, and the rows of its hot keys alone, None if there are none.

    ``_split`` ascends with ``order`` within a hot key and is the same for rows that
    are equal in it; other keys have one value.  ``counted`` is a cheaper table with
    at least as many rows of each key as ``df``.
    """
    counts = (df if counted is None else counted).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.where(F.col("_rows") > settings.rows_per_split)
    total = counts.agg(F.sum("_rows")).first()[0]
    if total is None:
        return df.withColumn(SPLIT, F.lit(0)), None
    hot = kept(counts.select(*keys), "hot-keys")
    ranged = df.join(hot, keys, "left_semi").repartitionByRange(
        -(-total // settings.rows_per_split), *map(F.col, keys), *sort_columns(order))
    ranged = kept(ranged.withColumn(SPLIT, F.spark_partition_id()), "hot-rows")
    return df.join(hot, keys, "left_anti").withColumn(SPLIT, F.lit(0)).unionByName(ranged), ranged


def running_sums(df: DataFrame, keys: list[str], order: list[tuple[str, bool]], sums: dict[str, Column],
                 settings: SkewSettings = DEFAULT_SKEW, counted: DataFrame | None = None) -> DataFrame:
    """For each row, running totals of ``sums`` over its key in ``order``.

    Rows tied on all of ``order`` are counted in row order (a ROWS frame).
    """
    rows, hot = split_hot(df, keys, order, settings, counted)
    to_here = Window.partitionBy(*keys, SPLIT).orderBy(*sort_columns(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", *[F.sum(expr).over(to_here).alias(name) for name, expr in sums.items()])
    if hot is None:
        return rows.drop(SPLIT)
    totals = hot.groupBy(*keys, SPLIT).agg(*[F.sum(expr).alias(f"_before_{name}") for name, expr in sums.items()])
    earlier = Window.partitionBy(*keys).orderBy(SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, SPLIT, *[F.sum(f"_before_{name}").over(earlier).alias(f"_before_{name}") for name in sums])
    rows = rows.join(offsets, [*keys, SPLIT], "left")
    return rows.withColumns({name: F.col(name) + F.coalesce(f"_before_{name}", F.lit(0)) for name in sums}).drop(
        SPLIT, *[f"_before_{name}" for name in sums])


def neighbour(df: DataFrame, keys: list[str], order: list[tuple[str, bool]], values: list[str], direction: str, prefix: str,
              settings: SkewSettings = DEFAULT_SKEW, counted: DataFrame | None = None) -> DataFrame:
    """Add ``prefix + value`` holding the previous (``'lag'``) or next (``'lead'``)
    row's values within the key in ``order``.

    ``order`` must order rows totally within a key for the result to be
    deterministic.  The first (last) row of a range takes its neighbour from the
    range before (after) it.
    """
    if direction not in ("lag", "lead"):
        raise ValueError("direction must be 'lag' or 'lead'")
    rows, hot = split_hot(df, keys, order, settings, counted)
    fn = F.lag if direction == "lag" else F.lead
    packed = F.struct(*values)
    part = Window.partitionBy(*keys, SPLIT)
    rows = rows.withColumn("_near", fn(packed).over(part.orderBy(*sort_columns(order))))
    if hot is not None:
        # The end of every range that faces the row asked for: its last row for 'lag', the first for 'lead'.
        facing = part.orderBy(*sort_columns(order, reverse=direction == "lag"))
        ends = hot.withColumn("_place", F.row_number().over(facing)).where(F.col("_place") == 1)
        carried = ends.select(*keys, SPLIT, fn(packed).over(Window.partitionBy(*keys).orderBy(SPLIT)).alias("_carried"))
        rows = rows.join(carried, [*keys, SPLIT], "left").withColumn("_near", F.coalesce("_near", "_carried")).drop("_carried")
    return rows.select("*", *[F.col("_near")[value].alias(prefix + value) for value in values]).drop(SPLIT, "_near")
