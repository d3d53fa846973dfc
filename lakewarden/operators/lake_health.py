"""Health of the listing itself: lag, repeats, changes, folder sizes, freshness.

All of these work on listing rows (one per file and listing run), so each is a
single grouped aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.formatting import days_between, seconds_between, ts_lit
from lakewarden.functions.paths import ROOT_MARKER, lake_root, normalize_slashes, path_segments_after
from lakewarden.operators.catalog import decided_reads
from lakewarden.sources.listing import current_listing


def listing_lag(listing: DataFrame) -> DataFrame:
    """How long files wait between being written and being listed, per lake
    area and source (the first two folders below the root)."""
    rows = listing.where(~F.col("is_directory")).distinct()
    segs = path_segments_after(F.col("file_path"), lake_root(F.col("file_path")))
    lag = seconds_between("modified_at", "listed_at")
    return (
        rows.select(F.get(segs, 0).alias("area"), F.get(segs, 1).alias("source"), lag.alias("lag"))
        .groupBy("area", "source")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.max("lag").cast("long").alias("max_lag_sec"),
            F.count(F.when(F.col("lag") < 0, 1)).alias("negative"),
            F.count(F.when(F.col("lag") > 604800, 1)).alias("over_7_days"),
        )
    )


def duplicate_listings(listing: DataFrame) -> DataFrame:
    """Paths listed more than once, and whether size or time changed between."""
    return (
        listing.where(~F.col("is_directory"))
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct(F.struct("file_size_bytes", "modified_at")).alias("versions"),
            F.min("listed_at").alias("first_listed"),
            F.max("listed_at").alias("last_listed"),
        )
        .where(F.col("listings") > 1)
        .select(
            "file_path", "listings", "versions", (F.col("versions") > 1).alias("changed"), "first_listed", "last_listed"
        )
    )


def catalog_diff(
    listing: DataFrame, t1: str = "2024-07-01 00:00:00", t2: str = "2025-01-01 00:00:00"
) -> DataFrame:
    """Files added or rewritten between the listings as of ``t1`` and ``t2``."""
    old = current_listing(listing, listed_before=ts_lit(t1)).select(
        "file_path", F.col("file_size_bytes").alias("old_size"), F.col("modified_at").alias("old_modified")
    )
    new = current_listing(listing, listed_before=ts_lit(t2)).select(
        "file_path", F.col("file_size_bytes").alias("new_size"), F.col("modified_at").alias("new_modified")
    )
    j = new.join(old, "file_path", "left")
    exists = F.col("old_modified").isNotNull()
    same = F.col("old_size").eqNullSafe(F.col("new_size")) & F.col("old_modified").eqNullSafe(F.col("new_modified"))
    change = F.when(~exists, F.lit("added")).when(~same, F.lit("changed"))
    return j.select(
        "file_path", change.alias("change"), "old_size", "new_size", "old_modified", "new_modified"
    ).where(F.col("change").isNotNull())


def folder_size_rollup(files: DataFrame) -> DataFrame:
    """File count and bytes of every folder, counting everything beneath it,
    from the lake root (depth 0) down. Each file contributes one row per
    ancestor folder; the rows are summed with map-side partial aggregation."""
    root = lake_root(F.col("file_path"))
    parsed = files.select(
        F.regexp_replace(root, "/$", "").alias("_root"),
        path_segments_after(F.col("file_path"), root).alias("_segs"),
        F.coalesce("file_size_bytes", F.lit(0)).alias("b"),
    )
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size("_segs")),
        lambda i: F.struct(
            F.when(i == 0, F.col("_root"))
            .otherwise(F.concat(F.col("_root"), F.lit("/"), F.array_join(F.slice(F.col("_segs"), 1, i), "/")))
            .alias("folder"),
            i.alias("depth"),
        ),
    )
    return (
        parsed.select(F.explode(ancestors).alias("a"), "b")
        .groupBy(F.col("a.folder").alias("folder"))
        .agg(
            F.min("a.depth").cast("int").alias("depth"),
            F.count(F.lit(1)).alias("files"),
            F.sum("b").cast("long").alias("bytes"),
        )
    )


def table_folder(path: Column) -> Column:
    """``<root>tables/<source>/<table>/`` for a path lying in such a folder (at
    any depth), else NULL. One pattern, as joins repeat the expression in their filters."""
    # The group keeps the first /Files/ of the path, if any, as the end of its root.
    inside = rf"(?s)^(?>.*?{ROOT_MARKER}|)tables/[^/]*/[^/]*/"
    return F.nullif(F.regexp_extract(normalize_slashes(path), inside, 0), F.lit(""))


def table_freshness(files: DataFrame, as_of: str = "2025-01-01 00:00:00", max_age_days: int = 30) -> DataFrame:
    """When each table folder last changed, and whether that is too long ago."""
    agg = (
        files.select(table_folder(F.col("file_path")).alias("table_folder"), "modified_at")
        .where(F.col("table_folder").isNotNull())
        .groupBy("table_folder")
        .agg(F.count(F.lit(1)).alias("file_count"), F.max("modified_at").alias("last_modified"))
    )
    age = days_between(F.col("last_modified"), ts_lit(as_of)).cast("int")
    return agg.select(
        "table_folder", "file_count", "last_modified", age.alias("age_days"), (age > max_age_days).alias("stale")
    )


def small_file_tables(files: DataFrame, min_files: int = 2, max_avg_bytes: int = 33554432) -> DataFrame:
    """Table folders of many small Parquet files: compaction candidates."""
    return (
        files.where(F.col("file_name").endswith(".parquet"))
        .select(table_folder(F.col("file_path")).alias("table_folder"), F.coalesce("file_size_bytes", F.lit(0)).alias("b"))
        .where(F.col("table_folder").isNotNull())
        .groupBy("table_folder")
        .agg(F.count(F.lit(1)).alias("file_count"), F.sum("b").cast("long").alias("total_bytes"))
        .withColumn("avg_bytes", F.col("total_bytes") / F.col("file_count"))
        .where((F.col("file_count") >= min_files) & (F.col("avg_bytes") < max_avg_bytes))
    )


def read_retries(reads: DataFrame) -> DataFrame:
    """Files opened more than once, with failures and the final outcome."""
    distinct = reads.select("file_path", "attempted_at", "error_message").distinct()
    counts = (
        distinct.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count("error_message").alias("failures"),
        )
        .where(F.col("attempts") > 1)
    )
    final = decided_reads(distinct).select("file_path", (~F.col("failed")).alias("final_ok"))
    return counts.join(final, "file_path").select("file_path", "attempts", "failures", "final_ok")
