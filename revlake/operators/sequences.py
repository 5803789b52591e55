"""Operators over the ordered versions of each record.

The stored versions of a record are its distinct version keys, each
represented by its earliest stored row.  Consecutive pairs come from a
skew-safe lag, so a record with millions of versions is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.functions.dates import timestamp_of_epoch
from revlake.functions.text import bool_text
from revlake.operators.skew import DEFAULT_SKEW, SkewSettings, neighbour, running_sums
from revlake.operators.versions import earliest_stored_order, first_per_key
from revlake.spec import COMPARED_FIELDS, DEFAULT_SPEC, HistorySpec

PREVIOUS = "prev_"
EXISTS = "_exists"


def stored_versions(history: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per stored version key of a non-null key: its earliest stored row."""
    return first_per_key(history.where(F.col(spec.key).isNotNull()), [spec.key, spec.version],
                         earliest_stored_order(spec))


def known_keys(history: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """The key of every stored row that has one."""
    return history.select(spec.key).where(F.col(spec.key).isNotNull())


def with_previous(versions: DataFrame, values: list[str], spec: HistorySpec = DEFAULT_SPEC,
                  skew: SkewSettings = DEFAULT_SKEW, counted: DataFrame | None = None) -> DataFrame:
    """Add ``prev_<value>`` from the previous version of the same key (null first).

    ``prev__exists`` is true when there is a previous version.  ``counted`` is a
    table in which large keys are found at less cost, such as the whole history.
    """
    marked = versions.withColumn(EXISTS, F.lit(True))
    return neighbour(marked, [spec.key], [(spec.version, True)], [spec.version, EXISTS, *values], "lag", PREVIOUS, skew, counted)


def status_transitions(history: DataFrame, spec: HistorySpec = DEFAULT_SPEC,
                       skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Counts of (status before, status after) over consecutive versions."""
    pairs = with_previous(stored_versions(history, spec).select(spec.key, spec.version, "status"),
                          ["status"], spec, skew, known_keys(history, spec))
    return (pairs.where(F.col(PREVIOUS + EXISTS))
            .groupBy(F.col(PREVIOUS + "status").alias("from_status"), F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def _as_text(df: DataFrame, name: str) -> F.Column:
    data_type = df.schema[name].dataType.simpleString()
    return bool_text(name) if data_type == "boolean" else F.col(name).cast("string")


def field_change_log(history: DataFrame, fields: tuple[str, ...] = COMPARED_FIELDS,
                     spec: HistorySpec = DEFAULT_SPEC, skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """One row per field that changed between consecutive versions of a record."""
    versions = stored_versions(history, spec).select(spec.key, spec.version, *fields)
    pairs = with_previous(versions, list(fields), spec, skew, known_keys(history, spec)).where(F.col(PREVIOUS + EXISTS))
    changes = F.array(*[
        F.when(~F.col(f).eqNullSafe(F.col(PREVIOUS + f)),
               F.struct(F.lit(f).alias("field"),
                        _as_text(pairs, PREVIOUS + f).alias("old_value"),
                        _as_text(pairs, f).alias("new_value")))
        for f in fields])
    return (pairs.select(spec.key, F.col(PREVIOUS + spec.version).alias("from_version"),
                         F.col(spec.version).alias("to_version"),
                         F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"))
            .select(spec.key, "from_version", "to_version", "c.field", "c.old_value", "c.new_value"))


def validity_intervals(history: DataFrame, spec: HistorySpec = DEFAULT_SPEC,
                       skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Each stored version valid from itself until the next greater version of its record."""
    versions = stored_versions(history, spec).select(spec.key, spec.version, "status", "title")
    nxt = neighbour(versions, [spec.key], [(spec.version, True)], [spec.version], "lead", "next_", skew, known_keys(history, spec))
    valid_to = timestamp_of_epoch(F.col("next_" + spec.version))
    return nxt.select(spec.key, spec.version,
                      timestamp_of_epoch(spec.version).alias("valid_from"),
                      valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
                      "status", "title")


def revision_positions(history: DataFrame, spec: HistorySpec = DEFAULT_SPEC,
                       skew: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Gap-free 1-based position of every stored row within its key, oldest first."""
    order = [(spec.version, True), *[(c, True) for c in spec.ingest_date], (spec.revision, True)]
    rows = history.where(F.col(spec.key).isNotNull()).select(spec.key, spec.version, spec.revision,
                                                             *spec.ingest_date)
    ranked = running_sums(rows, [spec.key], order, {"position": F.lit(1)}, skew)
    return ranked.select(spec.key, spec.version, spec.revision, *spec.ingest_date,
                         F.col("position").cast("int").alias("position"))


def revision_conflicts(history: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Keys whose stored revision numbers are not exactly 1..n."""
    k, r = spec.key, spec.revision
    per_value = history.where(F.col(k).isNotNull()).groupBy(k, r).agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_value.groupBy(k).agg(F.sum("_c").alias("_n"), F.max(r).alias("max_revision"),
                                       F.count(F.when(F.col("_c") > 1, 1)).alias("repeated"))
    in_range = (per_value.join(per_key.select(k, "_n"), [k])
                .where(F.col(r).between(F.lit(1), F.col("_n")))
                .groupBy(k).agg(F.count(F.lit(1)).alias("_present")))
    out = per_key.join(in_range, [k], "left").withColumn(
        "missing", F.col("_n") - F.coalesce(F.col("_present"), F.lit(0)))
    return (out.where((F.col("repeated") > 0) | (F.col("missing") > 0))
            .select(k, F.col("_n").cast("int").alias("rows"), F.col("max_revision").cast("int"),
                    F.col("repeated").cast("int"), F.col("missing").cast("int")))
