"""The lake listing: what files exist now, and which folders are tables.

A listing table has one row per entry a listing run returned:
``file_path, file_name, file_size_bytes, modified_at, is_directory, listed_at``.
The same path can be listed many times; the current listing keeps one row per
path, the latest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.paths import lake_root, normalize_slashes

LISTING_COLUMNS = ["file_path", "file_name", "file_size_bytes", "modified_at", "listed_at"]


def latest_per_path(listing: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ``file_path``: the one with the latest ``listed_at``, then the
    latest ``modified_at``, then the largest size (NULL smallest).

    Done with a ``max`` over a struct, so each task pre-aggregates its paths
    before the shuffle; a path listed thousands of times never lands whole in
    one task.
    """
    keep = keep or ["file_name"]
    order = ["listed_at", "modified_at", "file_size_bytes"]
    rest = [c for c in keep if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return listing.groupBy("file_path").agg(best).select(
        "file_path", *[F.col(f"_best.{c}").alias(c) for c in order + rest]
    )


def current_listing(
    listing: DataFrame,
    root: str | None = None,
    recursive: bool = True,
    listed_before: Column | None = None,
) -> DataFrame:
    """Every file under ``root`` as the listing reports it now.

    Directory entries are dropped and each path counts once (see
    :func:`latest_per_path`). ``root`` defaults to each path's own lake root.
    Without ``recursive`` only paths directly under ``root`` are kept.
    Backslashes count as ``/`` for matching; paths are returned as written.
    ``listed_before`` restricts the listing to rows listed before that time.

    Columns: file_path, file_name, file_size_bytes, modified_at, listed_at.
    """
    rows = listing.where(~F.col("is_directory"))
    if listed_before is not None:
        rows = rows.where(F.col("listed_at") < listed_before)
    current = latest_per_path(rows)
    norm = normalize_slashes(F.col("file_path"))
    root_col = lake_root(F.col("file_path")) if root is None else F.lit(root.replace("\\", "/"))
    current = current.where(norm.startswith(root_col))
    if not recursive:
        rest = F.substring(norm, F.length(root_col) + 1, 1 << 30)
        current = current.where(F.instr(rest, "/") == 0)
    return current.select(*LISTING_COLUMNS)


def list_files(listing: DataFrame, root: str | None = None, recursive: bool = True) -> DataFrame:
    """Name, path and size of every current file: the catalog's inventory.

    Columns: file_name, file_path, file_size_bytes, is_directory (always false).
    """
    return current_listing(listing, root, recursive).select(
        "file_name", "file_path", "file_size_bytes", F.lit(False).alias("is_directory")
    )


def tables_base(base: str | None, area: str = "tables/erp/") -> Column:
    """The table base folder: ``base`` as given (slashes normalised), or each
    path's lake root followed by ``area``."""
    if base is None:
        return F.concat(lake_root(F.col("file_path")), F.lit(area))
    return F.lit(base.replace("\\", "/"))


def table_of(base: Column) -> Column:
    """The table name of a listing row under ``base``: the first segment after
    it, when the row lies in a subfolder of ``base``; else NULL."""
    norm = normalize_slashes(F.col("file_path"))
    rest = F.substring(norm, F.length(base) + 1, 1 << 30)
    name = F.substring_index(rest, "/", 1)
    return F.when(norm.startswith(base) & (F.instr(rest, "/") > 1), name)


def list_tables(listing: DataFrame, base: str | None = None, only: str | None = None) -> DataFrame:
    """Names of the table folders directly under ``base``.

    Every listing row counts, directory entries included. A table is a name
    ``t`` without ``/`` such that some path starts with ``base + t + '/'``.
    Files lying directly in ``base`` are not tables. With ``only``, just that
    name when it is a table.
    """
    t = table_of(tables_base(base))
    names = listing.select(t.alias("table_name")).where(F.col("table_name").isNotNull()).distinct()
    if only is not None:
        names = names.where(F.col("table_name") == F.lit(only))
    return names
