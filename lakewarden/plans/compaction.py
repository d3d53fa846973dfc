"""Compaction: tables of many small Parquet files, rewritten as few large ones.

A table's new files are written beside it and counted before anything changes. Then the old
folder moves to ``_replaced`` and the new one takes its place. Nothing is deleted: the owner
decides when the replaced files may go. If the job stops between the two moves, the
next run makes the second one.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakewarden.plans.parquet_folders import TABLES_AT_ONCE
from lakewarden.sources import store
from lakewarden.sources.readers import reason, spark_path
from lakewarden.sources.table_folders import TableFolders, find_tables, read_files, settings, table_health
from lakewarden.sources.tables import storage_root

TARGET_BYTES = 128 << 20
#: Names the files of a compacted table, so that a table left as it is needs no second run.
MARKER = "_compacted"
_SETTINGS = {"spark.sql.caseSensitive": "true", "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_RESULT = "table_name string, folder string, files_before long, files_after long, row_count long"


def _mark(files: list[tuple[str, str, int]], target_bytes: int) -> str:
    """A digest of the (folder, file name, bytes) of a table's files."""
    return hashlib.sha256(repr((target_bytes, sorted(files))).encode()).hexdigest()


def _finish_moves(spark: SparkSession, root: str) -> None:
    """Put complete new tables in place where an earlier run stopped between its two moves.

    A run that stopped before the first one left its table in force, so its new folder is
    out of date and stays where it is.
    """
    for new in store.list_names(spark, f"{root}/_replacing"):
        run, name = new.split(".", 1)
        source, place = f"{root}/_replacing/{new}", f"{root}/tables/{name}"
        if store.exists(spark, f"{source}/{MARKER}") and store.exists(spark, f"{root}/_replaced/{run}/{name}") and not store.exists(spark, place):
            store.move(spark, source, place)


def _write_compacted(spark: SparkSession, tables: TableFolders, table: Row, new: str, target_bytes: int) -> dict[str, int]:
    """Write the table to the folder ``new``, and return the rows of each of its folders."""
    old, name = f"{tables.base}/{table['table_name']}", table["table_name"]
    files = tables.files.where(F.col("table_name") == name)
    sizes = files.groupBy("folder").agg(F.count("*").alias("files"), F.sum("file_size_bytes").alias("bytes"))
    plan = [(r["folder"], k, min(r["files"], -(-r["bytes"] // target_bytes))) for k, r in enumerate(sizes.orderBy("folder").collect())]
    rows = read_files(spark, old)
    number, slot, at = (next(c for c in (f"{'_' * k}{base}" for k in range(1, 99)) if c not in rows.columns) for base in ("folder", "slot", "at"))

    columns = [F.col(f"`{c.replace('`', '``')}`") for c in rows.columns]
    below = F.regexp_replace(F.substring(spark_path(F.col("_metadata.file_path")), len(tables.base.removeprefix("file:")) - len("tables") + 1, 1 << 30), r"/[^/]*\z", "")
    placed = rows.select(*columns, below.alias(at)).join(spark.createDataFrame(plan, f"{at} string, {number} int, slots long"), at)
    dealt = placed.withColumn(slot, F.pmod(F.monotonically_increasing_id(), F.col("slots")))
    dealt.repartition(number, slot).select(*columns, number, slot).write.partitionBy(number, slot).parquet(f"{new}.parts")
    empty = f"{new}.empty"
    rows.limit(0).coalesce(1).write.parquet(empty)
    written = set(store.list_names(spark, f"{new}.parts"))
    for folder, k, _ in plan:
        target = new + folder.removeprefix(f"tables/{name}")
        if f"{number}={k}" in written:
            for path in store.list_files(spark, f"{new}.parts/{number}={k}"):
                store.move(spark, f"{new}.parts/{number}={k}/{path}", f"{target}/{path.replace('/', '-').removeprefix(f'{slot}=')}")
        else:
            (part,) = (p for p in store.list_names(spark, empty) if p.endswith(".parquet"))
            store.copy(spark, f"{empty}/{part}", f"{target}/{part}")
    store.remove(spark, f"{new}.parts")
    store.remove(spark, empty)

    base = len(new.removeprefix("file:")) + 1
    back = read_files(spark, new).groupBy(F.substring(spark_path(F.col("_metadata.file_path")), base, 1 << 30).alias("path")).count().collect()
    counts = dict.fromkeys((folder for folder, _, _ in plan), 0)
    for r in back:
        counts[f"tables/{name}{r['path'].rpartition('/')[0]}"] += r["count"]
    if sum(counts.values()) != table["rows"]:
        raise ValueError(f"{sum(counts.values())} of {table['rows']} rows were written")
    return counts


def compact_tables(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """(table_name, folder, files_before, files_after, row_count) for each folder that
    holds Parquet files of a readable table below ``root``.

    Folders keep their names and rows; every new file has the merged columns of its table. A folder
    gets one file per ``target_bytes`` of its old ones, never more than it had, and one
    without rows gets an empty file. Other files of the table are copied along. Tables that
    cannot be read in full stay as they are; their errors are stored as the table
    ``compaction_errors``. A table unchanged since its last compaction is not written again.
    """
    root, run = root.rstrip("/"), uuid.uuid4().hex[:12]
    _finish_moves(spark, root)
    tables = find_tables(spark, root)
    folders = tables.files.join(tables.footers.select("file_path", "footer_rows"), "file_path").groupBy("table_name", "folder")
    before = folders.agg(F.collect_list(F.struct("folder", "file_name", "file_size_bytes")).alias("files"), F.sum("footer_rows").alias("rows"))

    def compact(table: Row) -> tuple[list[tuple], str | None]:
        name = table["table_name"]
        if table["error"] is not None:
            return [], table["error"]
        held = {r["folder"]: (list(map(tuple, r["files"])), r["rows"]) for r in before.where(F.col("table_name") == name).collect()}
        place = f"{tables.base}/{name}"
        mark = _mark([file for files, _ in held.values() for file in files], target_bytes)
        if store.read_text(spark, f"{place}/{MARKER}") == mark:
            return [(name, folder, len(files), len(files), rows) for folder, (files, rows) in held.items()], None
        new = f"{root}/_replacing/{run}.{name}"
        try:
            counts = _write_compacted(spark, tables, table, new, target_bytes)
        except (PySparkException, Py4JJavaError, ValueError) as err:
            return [], reason(err)
        for path in store.list_files(spark, place):
            if not path.endswith(".parquet") and path != MARKER:
                store.copy(spark, f"{place}/{path}", f"{new}/{path}")
        written = [(f"tables/{name}/{path}".rpartition("/")[0], path.rpartition("/")[2], size) for path, size in store.list_files(spark, new).items() if path.endswith(".parquet")]
        store.write_text(spark, f"{new}/{MARKER}", _mark(written, target_bytes))
        store.move(spark, place, f"{root}/_replaced/{run}/{name}")
        store.move(spark, new, place)
        after = [folder for folder, _, _ in written]
        return [(name, folder, len(held[folder][0]), after.count(folder), rows) for folder, rows in counts.items()], None

    with settings(spark, _SETTINGS), ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        waiting = table_health(tables).orderBy("table_name").collect()
        done = list(pool.map(inheritable_thread_target(spark)(compact), waiting))
    errors = [(table["table_name"], error) for table, (_, error) in zip(waiting, done) if error is not None]
    store.save_table(spark.createDataFrame(errors, "table_name string, error string"), f"{storage_root(spark)}/tables/compaction_errors", "compaction_errors")
    return spark.createDataFrame([row for rows, _ in done for row in rows], _RESULT)
