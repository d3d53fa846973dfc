"""Stored SCD2 history: create, load one snapshot, replay all snapshots.

Each load writes one folder ``v=N``: the rows that it closed and all rows that are
current after it. Closed rows never change, so they are written once, however long the
history grows: it consists of the closed rows of all loads and the current rows of the
newest one. A folder counts once Spark has committed it, so a load that stops half-way leaves
the one before in force. Replays resume after the newest load: older snapshots are done,
and the one at exactly that time is applied again, which changes nothing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.formatting import ts_lit
from lakewarden.operators import scd2
from lakewarden.sources import store
from lakewarden.sources.tables import materialize


def create_history(spark: SparkSession, path: str) -> DataFrame:
    """The history at ``path``, created empty with the fixed schema if missing.
    An existing table is returned untouched; what a stopped attempt left is not one."""
    if not any(not name.startswith(("_", ".")) for name in store.list_names(spark, path)):
        spark.createDataFrame([], scd2.HISTORY_SCHEMA).write.mode("append").parquet(path)
    return spark.read.parquet(path)


@dataclass
class Load:
    """One applied snapshot, and the versions of the history before and after it."""

    as_of: str
    history_dir: str
    before: int
    after: int


def _text(ts) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S.%f")


def read_history(spark: SparkSession, history_dir: str, version: int | None = None) -> DataFrame | None:
    """The stored history after load ``version``, by default the newest; None without any."""
    version = store.latest_version(spark, history_dir) if version is None else version
    if version is None:
        return None
    rows = spark.read.schema(f"{scd2.HISTORY_SCHEMA}, v int").parquet(history_dir)
    return rows.where(F.when(F.col("is_current"), F.col("v") == version).otherwise(F.col("v") <= version)).select(*scd2.HISTORY_COLUMNS)


@dataclass
class Marks:
    """The largest surrogate key that a history has given out, and its latest ``valid_from``."""

    top: int
    latest: str | None

    @classmethod
    def of(cls, history: DataFrame) -> Marks:
        top, latest = history.agg(F.max("surrogate_key"), F.max("valid_from")).first()
        return cls(top or 0, latest and _text(latest))


def _write_load(rows: DataFrame, history_dir: str, version: int, marks: Marks) -> None:
    store.write_text(rows.sparkSession, f"{history_dir}/_marks/{version}.json", json.dumps(vars(marks)))
    rows.write.mode("overwrite").partitionBy("is_current").parquet(store.version_path(history_dir, version))


def _stored_marks(spark: SparkSession, history_dir: str, version: int) -> Marks:
    return Marks(**json.loads(store.read_text(spark, f"{history_dir}/_marks/{version}.json")))


def _apply(history_dir: str, initial: DataFrame, keyed: DataFrame, as_of: str) -> Load:
    """Write what the snapshot of time ``as_of``, one row per key in ``keyed``, changes."""
    spark = keyed.sparkSession
    version = store.latest_version(spark, history_dir)
    marks = Marks.of(initial) if version is None else _stored_marks(spark, history_dir, version)
    if marks.latest is not None and datetime.fromisoformat(marks.latest) > datetime.fromisoformat(as_of):
        raise ValueError(f"load time {as_of} is earlier than stored history ({marks.latest})")
    if version is None:
        version = 0
        _write_load(initial.select(*scd2.HISTORY_COLUMNS), history_dir, version, marks)

    open_rows = spark.read.schema(f"{scd2.HISTORY_SCHEMA}, v int").parquet(history_dir).where(F.col("is_current") & (F.col("v") == version)).drop("v")
    source, _ = scd2.split_source(keyed)
    added = scd2.new_versions(open_rows, source, as_of, marks.top)  # its rows are stored already, for their ids
    count = added.count()
    after = Marks(marks.top + count, as_of if count else marks.latest)
    _write_load(scd2.expire(open_rows, source, as_of).unionByName(added), history_dir, version + 1, after)
    return Load(as_of, history_dir, version, version + 1)


def _write_set_aside(keyed: DataFrame, history_dir: str) -> None:
    """Store the keys with two values in one snapshot, by snapshot; those of other snapshots stay."""
    conflicts = keyed.where(~F.col("low").eqNullSafe(F.col("high"))).select("snapshot_at", *scd2.KEYS)
    writer = conflicts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("snapshot_at").parquet(f"{history_dir}/_quarantine")


def apply_load(history_dir: str, initial: DataFrame, snapshots: DataFrame, as_of: str) -> tuple[DataFrame, Load]:
    """Apply one snapshot to the newest stored version (or ``initial`` when
    nothing is stored yet), and write what it changes as the next version and the
    set-aside keys beside it. Returns the stored history and the load record.
    A load older than the history is refused before anything is written."""
    keyed = materialize(scd2.keyed_snapshots(snapshots.where(F.col("snapshot_at") == ts_lit(as_of))), "snapshot")
    load = _apply(history_dir, initial, keyed, as_of)
    _write_set_aside(keyed, history_dir)
    return read_history(snapshots.sparkSession, history_dir, load.after), load


def replay(history_dir: str, initial: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, list[Load]]:
    """Apply every distinct ``snapshot_at`` in ascending order, each load seeing
    the one before, resuming after the newest stored version."""
    spark = snapshots.sparkSession
    version = store.latest_version(spark, history_dir)
    done_until = None if version is None else _stored_marks(spark, history_dir, version).latest
    if done_until is not None:
        snapshots = snapshots.where(F.col("snapshot_at") >= ts_lit(done_until))
    keyed = materialize(scd2.keyed_snapshots(snapshots), "snapshots")
    times = [r[0] for r in keyed.select("snapshot_at").distinct().orderBy("snapshot_at").collect()]
    loads = [_apply(history_dir, initial, keyed.where(F.col("snapshot_at") == ts_lit(_text(t))), _text(t)) for t in times]
    if loads:
        _write_set_aside(keyed, history_dir)
    stored = read_history(spark, history_dir)
    return initial if stored is None else stored, loads


def repair_history(history_dir: str, history: DataFrame) -> DataFrame:
    """Repair ``history``, write the rows set aside and then the repaired history
    as the next version of ``history_dir``."""
    repaired = scd2.repair(history)
    latest = store.latest_version(history.sparkSession, history_dir)
    version = 0 if latest is None else latest + 1
    set_aside = history.join(repaired, "surrogate_key", "left_anti")
    set_aside.write.mode("overwrite").parquet(f"{history_dir}/_set_aside/v={version:08d}")
    return store.write_version(repaired, history_dir)[1]


def change_summary(spark: SparkSession, snapshots: DataFrame, loads: list[Load]) -> DataFrame:
    """Per load: new, changed, unchanged, missing and set-aside keys and rows
    closed, from the stored versions before and after it."""
    out = None
    for load in loads:
        s = scd2.load_summary(*(read_history(spark, load.history_dir, v) for v in (load.before, load.after)), snapshots, load.as_of)
        out = s if out is None else out.unionByName(s)
    if out is None:
        out = spark.createDataFrame(
            [], "snapshot_at timestamp_ntz, source_keys bigint, new_keys bigint, changed bigint, unchanged bigint, "
            "missing bigint, set_aside bigint, expired_rows bigint"
        )
    return out
