"""Type 2 slowly changing dimension history, as joins instead of MERGE.

A history row is a version of a business key's tracked values with a validity
interval ``[valid_from, valid_to)``; the open version has ``valid_to`` at the
sentinel 9999-12-31 and ``is_current`` true. One load compares a source
snapshot with the current versions:

* keys whose source value differs get their current versions closed at the
  load time (:func:`expire`);
* source rows with no equal current version become new current versions with
  fresh surrogate keys (:func:`new_versions`);
* keys absent from the snapshot stay current.

All comparisons are null-safe, so a change to or from NULL is a change and a
NULL key part is a value. A key with two different values in one snapshot is
set aside and treated as absent. Joins are equi-joins on the key columns (with
``<=>``), so Spark can shuffle or broadcast them as sizes dictate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.formatting import ts_lit
from lakewarden.operators.keys import dense_ids

KEYS = ["sku", "ean", "asin"]
TRACKED = ["ean_qty_per_sku"]
OPEN_END = "9999-12-31 00:00:00"
HISTORY_COLUMNS = ["surrogate_key", *KEYS, *TRACKED, "valid_from", "valid_to", "is_current"]
HISTORY_SCHEMA = (
    "surrogate_key bigint, sku string, ean string, asin string, ean_qty_per_sku int, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


def _as_ts(t: str | Column) -> Column:
    return ts_lit(t) if isinstance(t, str) else t


def _same(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def key_order(keys: list[str] = KEYS) -> list[Column]:
    """Key columns ascending by code point, NULL first."""
    return [F.col(k).asc_nulls_first() for k in keys]


def snapshot_source(
    snapshots: DataFrame, as_of: str | Column, keys: list[str] = KEYS, tracked: list[str] = TRACKED,
    time_col: str = "snapshot_at",
) -> tuple[DataFrame, DataFrame]:
    """The loadable rows of the snapshot taken at ``as_of`` and the set-aside keys.

    Identical repeated rows are one. A key with more than one distinct value
    (NULL counting as a value) is set aside. Returns (source, set_aside) where
    source has one row per key and set_aside has the keys only.
    """
    return split_source(keyed_snapshots(snapshots.where(F.col(time_col) == _as_ts(as_of)), keys, tracked, time_col), keys, tracked)


def keyed_snapshots(snapshots: DataFrame, keys: list[str] = KEYS, tracked: list[str] = TRACKED, time_col: str = "snapshot_at") -> DataFrame:
    """One row per snapshot and key with the smallest and largest tracked values, ``low``
    and ``high``. They differ where the key has more than one value."""
    values = F.struct(*tracked)
    return snapshots.groupBy(time_col, *keys).agg(F.min(values).alias("low"), F.max(values).alias("high"))


def split_source(keyed: DataFrame, keys: list[str] = KEYS, tracked: list[str] = TRACKED) -> tuple[DataFrame, DataFrame]:
    """(source, set_aside) of :func:`snapshot_source`, from the rows of one snapshot in ``keyed``."""
    single = F.col("low").eqNullSafe(F.col("high"))
    return keyed.where(single).select(*keys, *(F.col("low")[name].alias(name) for name in tracked)), keyed.where(~single).select(*keys)


def current_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def changed_keys(history: DataFrame, source: DataFrame, keys: list[str] = KEYS, tracked: list[str] = TRACKED) -> DataFrame:
    """Source keys with at least one current version whose value differs."""
    cur = current_rows(history).select(*keys, *tracked)
    differs = ~_same(source, cur, tracked)
    return source.join(cur, _same(source, cur, keys) & differs, "left_semi").select(*keys)


def expire(
    history: DataFrame, source: DataFrame, as_of: str | Column, keys: list[str] = KEYS, tracked: list[str] = TRACKED
) -> DataFrame:
    """Every history row, with current versions of changed keys closed at ``as_of``.

    Each current row is judged on its own: a current row equal to the source
    value stays open, one that differs is closed.
    """
    src = source.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(t).alias(f"_v_{t}") for t in tracked]).withColumn(
        "_in_source", F.lit(True)
    )
    cond = reduce(lambda a, b: a & b, [history[k].eqNullSafe(src[f"_k_{k}"]) for k in keys])
    j = history.join(src, cond, "left")
    same_value = reduce(lambda a, b: a & b, [F.col(t).eqNullSafe(F.col(f"_v_{t}")) for t in tracked])
    close = F.col("is_current") & F.coalesce(F.col("_in_source"), F.lit(False)) & ~same_value
    return j.select(
        *[c for c in history.columns if c not in ("valid_to", "is_current")],
        F.when(close, _as_ts(as_of)).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    ).select(*history.columns)


def new_versions(
    history: DataFrame,
    source: DataFrame,
    as_of: str | Column,
    start: int,
    keys: list[str] = KEYS,
    tracked: list[str] = TRACKED,
) -> DataFrame:
    """Source rows without an equal current version, as new current versions
    numbered ``start + 1, ...`` in key order (code point, NULL first)."""
    cur = current_rows(history).select(*keys, *tracked)
    fresh = source.join(cur, _same(source, cur, keys + tracked), "left_anti")
    numbered = dense_ids(fresh, key_order(keys), start=start, id_col="surrogate_key")
    return numbered.select(
        "surrogate_key",
        *keys,
        *tracked,
        _as_ts(as_of).alias("valid_from"),
        ts_lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def max_key(history: DataFrame) -> int:
    row = history.agg(F.max("surrogate_key")).first()
    return 0 if row is None or row[0] is None else int(row[0])


def apply_snapshot(
    history: DataFrame, snapshots: DataFrame, as_of: str, keys: list[str] = KEYS, tracked: list[str] = TRACKED
) -> tuple[DataFrame, DataFrame]:
    """One load: (new history, set-aside keys). Applying the same snapshot twice
    changes nothing; every loaded key ends with exactly one current version.

    A load older than the stored history is refused before anything is
    computed; the same one-row aggregate gives the largest surrogate key.
    """
    stats = history.agg(F.max("valid_from").alias("latest"), F.max("surrogate_key").alias("top")).first()
    if stats["latest"] is not None and stats["latest"] > _py_ts(as_of):
        raise ValueError(f"load time {as_of} is earlier than stored history ({stats['latest']})")
    start = 0 if stats["top"] is None else int(stats["top"])
    source, set_aside = snapshot_source(snapshots, as_of, keys, tracked)
    # One row per loaded key, reused by expiry, new versions and their
    # numbering: computed once instead of once per branch.
    from lakewarden.sources.tables import materialize

    source = materialize(source, "scd2-source")
    expired = expire(history, source, as_of, keys, tracked)
    added = new_versions(history, source, as_of, start, keys, tracked)
    return expired.unionByName(added), set_aside


def _py_ts(text: str):
    import datetime as dt

    return dt.datetime.fromisoformat(text)


def surrogate_keys(snapshots: DataFrame, start: int, keys: list[str] = KEYS) -> DataFrame:
    """Dense ids ``start + 1, ...`` for the distinct business keys, in key order."""
    distinct = snapshots.select(*keys).distinct()
    return dense_ids(distinct, key_order(keys), start=start, id_col="surrogate_key").select(*keys, "surrogate_key")


def as_of_view(history: DataFrame, t: str) -> DataFrame:
    """The versions valid at ``t``: ``valid_from <= t < valid_to``."""
    ts = ts_lit(t)
    return history.where((F.col("valid_from") <= ts) & (ts < F.col("valid_to")))


def history_check(history: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Keys breaking an invariant, per kind of problem, with occurrences.

    Kinds: ``multiple_current`` (current rows, when more than one),
    ``overlap`` and ``gap`` (consecutive versions whose interval ends after or
    before the next begins), ``bad_interval`` (``valid_to <= valid_from``) and
    ``open_flag`` (``is_current`` disagreeing with an open ``valid_to``).
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy("valid_from", "surrogate_key")
    nxt = F.lead("valid_from").over(w)
    flagged = history.select(
        *keys,
        F.col("is_current").cast("int").alias("_cur"),
        F.when(nxt.isNotNull() & (F.col("valid_to") > nxt), 1).otherwise(0).alias("_overlap"),
        F.when(nxt.isNotNull() & (F.col("valid_to") < nxt), 1).otherwise(0).alias("_gap"),
        F.when(F.col("valid_to") <= F.col("valid_from"), 1).otherwise(0).alias("_bad"),
        F.when(F.col("is_current") != (F.col("valid_to") == ts_lit(OPEN_END)), 1).otherwise(0).alias("_flag"),
    )
    per_key = flagged.groupBy(*keys).agg(
        F.sum("_cur").alias("c"), F.sum("_overlap").alias("o"), F.sum("_gap").alias("g"),
        F.sum("_bad").alias("b"), F.sum("_flag").alias("f"),
    )
    issues = F.array(
        F.struct(F.lit("multiple_current").alias("issue"), F.when(F.col("c") > 1, F.col("c")).alias("n")),
        F.struct(F.lit("overlap").alias("issue"), F.col("o").alias("n")),
        F.struct(F.lit("gap").alias("issue"), F.col("g").alias("n")),
        F.struct(F.lit("bad_interval").alias("issue"), F.col("b").alias("n")),
        F.struct(F.lit("open_flag").alias("issue"), F.col("f").alias("n")),
    )
    return (
        per_key.select(*keys, F.explode(issues).alias("x"))
        .where(F.col("x.n") > 0)
        .select(*keys, F.col("x.issue").alias("issue"), F.col("x.n").cast("long").alias("occurrences"))
    )


def repair(history: DataFrame, keys: list[str] = KEYS, tracked: str = "ean_qty_per_sku") -> DataFrame:
    """The history with one unbroken line of versions per key, the last one current.

    Of versions that start together one stays: one with a value before one
    without, then the smallest surrogate key. Each version ends where the next begins.
    """
    from pyspark.sql import Window

    best = F.min(F.struct(F.col(tracked).isNull().alias("_empty"), "surrogate_key", tracked)).alias("_v")
    kept = history.groupBy(*keys, "valid_from").agg(best).select(*keys, "valid_from", "_v.surrogate_key", f"_v.{tracked}")
    following = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return kept.withColumn("_next", following).select(
        "surrogate_key", *keys, tracked, "valid_from",
        F.coalesce("_next", ts_lit(OPEN_END)).alias("valid_to"), F.col("_next").isNull().alias("is_current"),
    )


def snapshot_quarantine(snapshots: DataFrame, keys: list[str] = KEYS, tracked: str = "ean_qty_per_sku") -> DataFrame:
    """Keys with more than one distinct value in one snapshot (NULL counts as a
    value); identical repeats alone never qualify."""
    return (
        snapshots.groupBy("snapshot_at", *keys)
        .agg(F.sort_array(F.collect_set(F.struct(F.col(tracked).alias("v")))).alias("_v"), F.count(F.lit(1)).alias("row_count"))
        .where(F.size("_v") > 1)
        .select("snapshot_at", *keys, F.transform("_v", lambda x: x["v"]).alias("qty_values"), "row_count")
    )


def key_lifecycle(history: DataFrame, keys: list[str] = KEYS, tracked: str = "ean_qty_per_sku") -> DataFrame:
    """Per key: versions, first and latest version start, current rows and the
    value of the current row with the largest surrogate key."""
    cur = F.when(F.col("is_current"), F.struct("surrogate_key", F.col(tracked).alias("v")))
    return history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
        F.count(F.when(F.col("is_current"), 1)).alias("current_rows"),
        F.max(cur).alias("_c"),
    ).select(*keys, "versions", "first_valid_from", "last_valid_from", "current_rows", F.col("_c.v").alias("current_qty"))


def load_summary(
    before: DataFrame, after: DataFrame, snapshots: DataFrame, as_of: str, keys: list[str] = KEYS, tracked: list[str] = TRACKED
) -> DataFrame:
    """Counts of one load: set-aside, source, new, changed, unchanged and
    missing keys, and rows closed."""
    source, set_aside = snapshot_source(snapshots, as_of, keys, tracked)
    any_before = before.select(*keys).distinct()
    cur_before = current_rows(before).select(*keys).distinct()
    got_version = after.where(F.col("valid_from") == ts_lit(as_of)).join(
        before.select("surrogate_key"), "surrogate_key", "left_anti"
    ).select(*keys).distinct()
    src = source.select(*keys)
    flags = (
        src.join(any_before.withColumn("_old", F.lit(True)), [src[k].eqNullSafe(any_before[k]) for k in keys], "left")
        .select(*[src[k] for k in keys], "_old")
    )
    flags = flags.join(
        got_version.withColumn("_new_version", F.lit(True)), [flags[k].eqNullSafe(got_version[k]) for k in keys], "left"
    ).select(*[flags[k] for k in keys], "_old", "_new_version")

    def metric(df: DataFrame, name: str, value: Column) -> DataFrame:
        return df.agg(value.cast("long").alias("value")).select(F.lit(name).alias("metric"), "value")

    key_counts = flags.agg(
        F.count(F.lit(1)).alias("source_keys"),
        F.count(F.when(F.col("_old").isNull(), 1)).alias("new_keys"),
        F.count(F.when(F.col("_old").isNotNull() & F.col("_new_version").isNotNull(), 1)).alias("changed"),
        F.count(F.when(F.col("_old").isNotNull() & F.col("_new_version").isNull(), 1)).alias("unchanged"),
    ).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("metric"), F.col(n).cast("long").alias("value"))
                    for n in ("source_keys", "new_keys", "changed", "unchanged")
                ]
            )
        ).alias("m")
    ).select("m.metric", "m.value")
    parts = [
        key_counts,
        metric(cur_before.join(src, _same(cur_before, src, keys), "left_anti"), "missing", F.count(F.lit(1))),
        metric(set_aside, "set_aside", F.count(F.lit(1))),
        metric(
            after.where(~F.col("is_current") & (F.col("valid_to") == ts_lit(as_of))).join(
                current_rows(before).select("surrogate_key"), "surrogate_key", "left_semi"
            ),
            "expired_rows",
            F.count(F.lit(1)),
        ),
    ]
    names = ["source_keys", "new_keys", "changed", "unchanged", "missing", "set_aside", "expired_rows"]
    long = reduce(lambda a, b: a.unionByName(b), parts)
    wide = long.groupBy().pivot("metric", names).agg(F.first("value"))
    return wide.select(ts_lit(as_of).alias("snapshot_at"), *[F.col(n).cast("long").alias(n) for n in names])
