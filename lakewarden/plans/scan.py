"""The lake scan job: build the catalog once, store it, and publish the view.

Reports read the stored catalog instead of rescanning. Storing also cuts the
plan's lineage, so a lost executor after the write costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.operators import catalog as cat
from lakewarden.sources import store
from lakewarden.sources.tables import materialize, storage_root

CATALOG_TABLE = "lake_catalog"
VIEW_NAME = "file_metadata"


def run_scan(lake, as_of: str = cat.DEFAULT_AS_OF, n: int = 5, table: str = CATALOG_TABLE) -> DataFrame:
    """Scan the lake, write the catalog as a new stored version, register the
    summary view ``file_metadata`` and return the stored catalog."""
    catalog = with_modified(lake.catalog(as_of, n), lake.files())
    table_dir = f"{storage_root(lake.spark)}/tables/{table}"
    _, stored = store.write_version(catalog, table_dir)
    cat.catalog_view(stored).createOrReplaceTempView(VIEW_NAME)
    return stored.select(*cat.CATALOG_COLUMNS)


def save_catalog(summary: DataFrame, table: str = "lake_file_metadata") -> DataFrame:
    """Replace the SQL table ``table`` with ``summary`` and read it back.

    Its files lie under the storage root; every save writes a new
    version, so a rerun never leaves two copies of a row and a failed save
    leaves the previous contents readable.
    """
    return store.save_table(summary, f"{storage_root(summary.sparkSession)}/tables/{table}", table)


def with_modified(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """The catalog plus each file's listed ``modified_at``, kept in storage so a
    later rescan can tell which files changed."""
    return catalog.join(files.select("file_path", "modified_at"), "file_path", "left").select(
        *cat.CATALOG_COLUMNS, "modified_at"
    )


def rescan(
    stored: DataFrame,
    listing: DataFrame,
    reads: DataFrame,
    fields: DataFrame,
    cells: DataFrame,
    as_of: str = cat.DEFAULT_AS_OF,
    n: int = 5,
) -> DataFrame:
    """Refresh a stored catalog from a new listing, reading only new or
    changed files.

    A file is new when its path is not stored, changed when its size or
    ``modified_at`` differs (null-safely). Unchanged rows are kept as stored,
    with their scan time; files gone from the listing are dropped. Reads and fields
    are filtered to the new and changed paths before any join. Cells are first reduced
    to counts and a few rows per file, so a large file's cells never meet in one task.
    The result has the stored catalog's columns.
    """
    from lakewarden.sources.listing import current_listing

    # Stored, so that the listing's path conditions are not repeated for every cell.
    current = materialize(current_listing(listing), "current")
    old = stored.select(
        "file_path", F.col("file_size_bytes").alias("_s"), F.col("modified_at").alias("_m")
    )
    same = (
        (current["file_path"] == old["file_path"])
        & current["file_size_bytes"].eqNullSafe(old["_s"])
        & current["modified_at"].eqNullSafe(old["_m"])
    )
    todo = materialize(current.join(old, same, "left_anti"), "changed")
    keep = stored.join(current.join(old, same, "left_semi").select("file_path"), "file_path", "left_semi")
    touched = todo.select("file_path")
    fresh = with_modified(
        cat.build_catalog(
            todo,
            reads.join(touched, "file_path", "left_semi"),
            fields.join(touched, "file_path", "left_semi"),
            cells,
            as_of,
            n,
        ),
        todo,
    )
    return keep.select(*cat.CATALOG_COLUMNS, "modified_at").unionByName(fresh)


def refresh_stored_catalog(lake, table_dir: str, as_of: str = cat.DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """Rescan against the newest stored version and write the result as the
    next version. A stop before the write leaves the old version in force, so
    rerunning resumes cleanly; rerunning after it reads only what changed since."""
    stored = store.read_latest(lake.spark, table_dir)
    if stored is None:
        refreshed = with_modified(lake.catalog(as_of, n), lake.files())
    else:
        refreshed = rescan(stored, lake.listing, lake.reads, lake.fields, lake.cells, as_of, n)
    _, out = store.write_version(refreshed, table_dir)
    return out
