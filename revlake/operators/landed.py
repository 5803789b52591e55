"""Operators over landed crawl rows: edits, late versions, crawl comparisons.

Run days are few (one per crawl day), so the ordered list of distinct days is
collected where a day needs its predecessor; everything per record stays in
distributed aggregations and joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions.dates import SECONDS_PER_DAY, epoch_of_date, parse_run_date
from revlake.spec import COMPARED_FIELDS, DEFAULT_SPEC, HistorySpec

RUN_DAY = "run_day"


def with_run_day(landed: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    return landed.withColumn(RUN_DAY, parse_run_date(spec.run_date))


def run_days(landed: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> list[date]:
    """Distinct run days in order (one per crawl day, so a short list)."""
    rows = landed.select(parse_run_date(spec.run_date).alias("d")).where("d IS NOT NULL").distinct().collect()
    return sorted(r[0] for r in rows)


def _day_map(days: list[date], offset: int):
    """Map column from each run day to the run day ``offset`` places later."""
    pairs = [(days[i], days[i + offset]) for i in range(len(days)) if 0 <= i + offset < len(days)]
    if not pairs:
        return F.create_map().cast("map<date,date>")
    return F.create_map(*[F.lit(x) for p in pairs for x in p])


def same_version_edits(landed: DataFrame, fields: tuple[str, ...] = COMPARED_FIELDS,
                       spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Version keys landed with more than one distinct combination of ``fields``.

    Distinct combinations come from a partially aggregated group-by; a field
    differs when its min and max disagree or it is null in some combinations
    and not in others, so no distinct count is needed per field.
    """
    combos = (landed.where(F.col(spec.key).isNotNull())
              .groupBy(spec.key, spec.version, *fields).agg(F.count(F.lit(1)).alias("_n")))
    names = sorted(fields)
    differs = {
        f: (F.min(f) != F.max(f)) | ((F.count(f) > 0) & (F.count(f) < F.count(F.lit(1))))
        for f in names
    }
    per_key = combos.groupBy(spec.key, spec.version).agg(
        F.count(F.lit(1)).cast("int").alias("variants"),
        *[d.alias(f"_d_{f}") for f, d in differs.items()])
    listed = F.filter(F.array(*[F.when(F.col(f"_d_{f}"), F.lit(f)) for f in names]), lambda x: x.isNotNull())
    return (per_key.where(F.col("variants") > 1)
            .select(spec.key, spec.version, "variants", listed.alias("fields")))


def late_versions(landed: DataFrame, history: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Version keys first landed after a greater version of their record was known.

    Known before day d: non-null versions stored in history or landed on an
    earlier run day.  The per-record running maximum is computed on the
    (record, day) table, which has one row per record and day whatever the
    record's volume.
    """
    k, v = spec.key, spec.version
    rows = with_run_day(landed).where(F.col(k).isNotNull() & F.col(v).isNotNull() & F.col(RUN_DAY).isNotNull())
    firsts = rows.groupBy(k, v).agg(F.min(RUN_DAY).alias("first_run_day"))
    stored = history.where(F.col(k).isNotNull() & F.col(v).isNotNull()).select(k, v)
    fresh = firsts.join(stored, [k, v], "left_anti")
    per_day = rows.groupBy(k, RUN_DAY).agg(F.max(v).alias("_day_max"))
    earlier = Window.partitionBy(k).orderBy(RUN_DAY).rowsBetween(Window.unboundedPreceding, -1)
    known_landed = per_day.select(k, F.col(RUN_DAY).alias("first_run_day"),
                                  F.max("_day_max").over(earlier).alias("_landed_max"))
    stored_max = stored.groupBy(k).agg(F.max(v).alias("_stored_max"))
    out = (fresh.join(known_landed, [k, "first_run_day"], "left")
           .join(stored_max, [k], "left")
           .withColumn("newest_known", F.greatest("_landed_max", "_stored_max")))
    return out.where(F.col("newest_known") > F.col(v)).select(k, v, "first_run_day", "newest_known")


def landing_quarantine(landed: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Landing positions whose row cannot be stored as a proper version, with the first reason."""
    day = parse_run_date(spec.run_date)
    limit = epoch_of_date(day) + SECONDS_PER_DAY
    reason = (F.when(F.col(spec.key).isNull(), "null_id")
              .when(F.col(spec.version).isNull(), "null_version")
              .when(F.col(spec.version) > limit, "future_version")
              .when(day.isNull(), "bad_run_date"))
    positions = list(spec.position)
    return (landed.select(*positions, spec.key, reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(positions))


def crawl_diff(landed: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Per run day after the first: ids that appeared, disappeared or showed other versions.

    Shown-version sets are compared exactly, element by element: every
    (id, day, version) is matched against the same triple of the previous
    run day by one aggregation, so no set is ever collected.
    """
    k, v = spec.key, spec.version
    days = run_days(landed, spec)
    triples = (with_run_day(landed, spec).where(F.col(k).isNotNull() & F.col(RUN_DAY).isNotNull())
               .select(k, RUN_DAY, v).distinct())
    following = _day_map(days, 1)
    shifted = triples.select(k, F.element_at(following, F.col(RUN_DAY)).alias(RUN_DAY), v,
                             F.lit(0).alias("_cur"), F.lit(1).alias("_prev")).where(F.col(RUN_DAY).isNotNull())
    current = triples.where(F.col(RUN_DAY) > F.lit(days[0]) if days else F.lit(False)).select(
        k, RUN_DAY, v, F.lit(1).alias("_cur"), F.lit(0).alias("_prev"))
    matched = (current.unionByName(shifted).groupBy(k, RUN_DAY, v)
               .agg(F.max("_cur").alias("_cur"), F.max("_prev").alias("_prev")))
    per_id = matched.groupBy(k, RUN_DAY).agg(
        F.max("_cur").alias("_on_day"), F.max("_prev").alias("_on_prev"),
        F.max((F.col("_cur") != F.col("_prev")).cast("int")).alias("_differs"))
    change = (F.when((F.col("_on_day") == 1) & (F.col("_on_prev") == 0), "appeared")
              .when((F.col("_on_day") == 0) & (F.col("_on_prev") == 1), "disappeared")
              .when(F.col("_differs") == 1, "changed"))
    return per_id.select(RUN_DAY, k, change.alias("change")).where(F.col("change").isNotNull())


def stale_responses(landed: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Ids whose greatest shown version fell below the previous run day's."""
    k, v = spec.key, spec.version
    days = run_days(landed, spec)
    shown = (with_run_day(landed, spec)
             .where(F.col(k).isNotNull() & F.col(v).isNotNull() & F.col(RUN_DAY).isNotNull())
             .groupBy(k, RUN_DAY).agg(F.max(v).alias("shown")))
    previous = shown.select(k, F.element_at(_day_map(days, 1), F.col(RUN_DAY)).alias(RUN_DAY),
                            F.col("shown").alias("previous_version"))
    return (shown.join(previous, [k, RUN_DAY], "inner")
            .where(F.col("shown") < F.col("previous_version"))
            .select(RUN_DAY, k, "shown", "previous_version"))


def flapping_records(landed: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Ids absent from some run day between their first and last present days."""
    k = spec.key
    days = run_days(landed, spec)
    index = F.create_map(*[x for i, d in enumerate(days) for x in (F.lit(d), F.lit(i))])
    present = (with_run_day(landed, spec).where(F.col(k).isNotNull() & F.col(RUN_DAY).isNotNull())
               .select(k, RUN_DAY).distinct())
    per_id = present.groupBy(k).agg(F.count(F.lit(1)).alias("_n"), F.min(RUN_DAY).alias("first_seen"),
                                    F.max(RUN_DAY).alias("last_seen"))
    span = F.element_at(index, F.col("last_seen")) - F.element_at(index, F.col("first_seen")) + 1
    return (per_id.withColumn("gaps", (span - F.col("_n")).cast("int"))
            .where(F.col("gaps") > 0).select(k, "gaps", "first_seen", "last_seen"))


def daily_load_summary(landed: DataFrame, history: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Per run day: rows read, null keys, version keys, repeats, appended keys and new ids."""
    k, v = spec.key, spec.version
    rows = with_run_day(landed, spec)
    read = rows.groupBy(RUN_DAY).agg(F.count(F.lit(1)).alias("rows_read"),
                                     F.count(F.when(F.col(k).isNull(), 1)).alias("null_ids"))
    keyed = rows.where(F.col(k).isNotNull())
    per_day_keys = keyed.groupBy(k, v, RUN_DAY).agg(F.count(F.lit(1)).alias("_rows"))
    keys_summary = per_day_keys.groupBy(RUN_DAY).agg(
        F.count(F.lit(1)).alias("version_keys"), F.sum("_rows").alias("_keyed_rows"))
    stored_keys = history.where(F.col(k).isNotNull()).select(k, v).distinct()
    first_day = per_day_keys.groupBy(k, v).agg(F.min(RUN_DAY).alias(RUN_DAY))
    appended = first_day.join(stored_keys, on=[first_day[k] == stored_keys[k],
                                               first_day[v].eqNullSafe(stored_keys[v])], how="left_anti")
    appended_per_day = appended.groupBy(RUN_DAY).agg(F.count(F.lit(1)).alias("appended"))
    stored_ids = history.where(F.col(k).isNotNull()).select(k).distinct()
    id_first = keyed.groupBy(k).agg(F.min(RUN_DAY).alias(RUN_DAY)).join(stored_ids, [k], "left_anti")
    new_ids = id_first.groupBy(RUN_DAY).agg(F.count(F.lit(1)).alias("new_ids"))
    out = (read.join(keys_summary, [RUN_DAY], "left")
           .join(appended_per_day, [RUN_DAY], "left")
           .join(new_ids, [RUN_DAY], "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        RUN_DAY, "rows_read", "null_ids",
        F.coalesce("version_keys", zero).alias("version_keys"),
        (F.coalesce("_keyed_rows", zero) - F.coalesce("version_keys", zero)).alias("repeated_rows"),
        F.coalesce("appended", zero).alias("appended"),
        F.coalesce("new_ids", zero).alias("new_ids"))
