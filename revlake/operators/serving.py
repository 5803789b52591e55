"""Comparing and merging the serving table against the history snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.operators.snapshots import rows_differ
from revlake.spec import COMPARED_FIELDS, SERVING_COLUMNS

KEY = "id"
VERSION = "registration_updated_at"


class PrimaryKeyError(ValueError):
    """The rows to publish would break the target's primary key."""


def key_violations(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Keys that are null or occur more than once, with their row counts."""
    return (rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col(key).isNull() | (F.col("rows") > 1)))


def check_primary_key(rows: DataFrame, key: str = KEY, shown: int = 20) -> None:
    """Raise :class:`PrimaryKeyError` before any write if ``key`` is null or repeated."""
    bad = key_violations(rows, key).limit(shown).collect()
    if bad:
        listed = ", ".join(f"{r[key]!r} x{r['rows']}" for r in bad)
        raise PrimaryKeyError(f"primary key {key} violated: {listed}")


def _later(a: F.Column, b: F.Column) -> F.Column:
    """a > b with null earliest."""
    return (a.isNotNull() & b.isNull()) | F.coalesce(a > b, F.lit(False))


def reconcile(serving: DataFrame, expected: DataFrame) -> DataFrame:
    """Classify every id of either table: missing, extra, stale, ahead, differs or same."""
    s, e = serving.alias("s"), expected.alias("e")
    joined = s.join(e, F.col(f"s.{KEY}") == F.col(f"e.{KEY}"), "full")
    sv, ev = F.col(f"s.{VERSION}"), F.col(f"e.{VERSION}")
    state = (F.when(F.col(f"s.{KEY}").isNull(), "missing")
             .when(F.col(f"e.{KEY}").isNull(), "extra")
             .when(_later(ev, sv), "stale")
             .when(_later(sv, ev), "ahead")
             .when(rows_differ("s", "e", COMPARED_FIELDS), "differs")
             .otherwise("same"))
    return joined.select(F.coalesce(F.col(f"s.{KEY}"), F.col(f"e.{KEY}")).alias(KEY),
                         sv.alias("serving_version"), ev.alias("history_version"), state.alias("state"))


def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """The target after merging source rows: a source row wins when its version is equal or later."""
    t, s = target.alias("t"), source.alias("s")
    joined = t.join(s, F.col(f"t.{KEY}") == F.col(f"s.{KEY}"), "full")
    take_source = F.col(f"t.{KEY}").isNull() | (
        F.col(f"s.{KEY}").isNotNull() & ~_later(F.col(f"t.{VERSION}"), F.col(f"s.{VERSION}")))
    return joined.select(*[
        F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in SERVING_COLUMNS])


def delta(target: DataFrame, source: DataFrame) -> DataFrame:
    """Source rows to insert (id absent from target) or update (any column differs)."""
    t, s = target.alias("t"), source.alias("s")
    joined = s.join(t, F.col(f"s.{KEY}") == F.col(f"t.{KEY}"), "left")
    op = (F.when(F.col(f"t.{KEY}").isNull(), "insert")
          .when(rows_differ("s", "t", SERVING_COLUMNS), "update"))
    return (joined.select(op.alias("op"), *[F.col(f"s.{c}").alias(c) for c in SERVING_COLUMNS])
            .where(F.col("op").isNotNull()))


def key_audit(serving: DataFrame, history_ids: DataFrame) -> DataFrame:
    """Serving ids that are not canonical decimal numbers, or that history never stored."""
    numeric = F.col(KEY).rlike(r"^(0|[1-9][0-9]*)\z")
    value = F.expr(f"try_cast({KEY} AS BIGINT)")
    keyed = serving.select(KEY, numeric.alias("_numeric"), value.alias("_value"))
    known = history_ids.select(F.col(KEY).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    matched = keyed.join(known.withColumn("_known", F.lit(True)), ["_value"], "left")
    problem = (F.when(~F.col("_numeric"), "not_numeric")
               .when(F.col("_known").isNull(), "unknown_id"))
    return matched.select(KEY, problem.alias("problem")).where(F.col("problem").isNotNull())
