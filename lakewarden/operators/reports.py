"""Reports over a catalog or listing: sizes, nulls, schema groups and drift.

Each report is one grouped aggregate or a window over per-file rows. The inputs
have one row per file, so the shuffles here are small next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.formatting import friendly_size
from lakewarden.functions.paths import file_extension, parent_folder


def files_with_nulls(catalog: DataFrame) -> DataFrame:
    """Read files holding at least one null cell, with the null columns and
    their percentages."""
    return catalog.where(F.col("has_nulls_in_cols").isNotNull()).select(
        "file_path", "file_name", "has_nulls_in_cols", "null_pct_per_col"
    )


def schema_groups(catalog: DataFrame) -> DataFrame:
    """One row per schema fingerprint: file count, sorted file names (repeats
    kept), sorted distinct folders, and the columns and types of the group's
    first file by path. Files without a fingerprint are skipped."""
    first = F.min(F.struct("file_path", "column_names", "column_types")).alias("_first")
    return (
        catalog.where(F.col("schema_fingerprint").isNotNull())
        .groupBy("schema_fingerprint")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.array_sort(F.collect_list("file_name")).alias("file_names"),
            F.array_sort(F.collect_set("folder")).alias("folders"),
            first,
        )
        .select(
            "schema_fingerprint",
            "file_count",
            "file_names",
            "folders",
            F.col("_first.column_names").alias("columns"),
            F.col("_first.column_types").alias("types"),
        )
    )


def scan_summary(catalog: DataFrame) -> DataFrame:
    """Files, bytes, rows and distinct schemas overall, per extension and per
    status, as (dimension, value) rows. An empty catalog still gives the total.

    One pass with grouping sets; the distinct schema count is exact.
    """
    spark = catalog.sparkSession
    cat = catalog.select(
        "file_extension",
        "scan_status",
        F.coalesce("file_size_bytes", F.lit(0)).alias("b"),
        F.coalesce("row_count", F.lit(0)).alias("r"),
        "schema_fingerprint",
    )
    g = cat.groupingSets([[], ["file_extension"], ["scan_status"]], "file_extension", "scan_status").agg(
        F.grouping("file_extension").alias("_ge"),
        F.grouping("scan_status").alias("_gs"),
        F.count(F.lit(1)).alias("files"),
        F.sum("b").alias("bytes"),
        F.sum("r").alias("rows"),
        F.count_distinct("schema_fingerprint").alias("schemas"),
    )
    agg = g.select(
        F.when(F.col("_ge") == 0, F.lit("extension")).when(F.col("_gs") == 0, F.lit("status")).otherwise(F.lit("total")).alias(
            "dimension"
        ),
        F.when(F.col("_ge") == 0, F.col("file_extension"))
        .when(F.col("_gs") == 0, F.col("scan_status"))
        .otherwise(F.lit(""))
        .alias("value"),
        "files",
        "bytes",
        "rows",
        "schemas",
    )
    zero = spark.createDataFrame(
        [("total", "", 0, 0, 0, 0)], "dimension string, value string, files bigint, bytes bigint, rows bigint, schemas bigint"
    )
    has_total = agg.where(F.col("dimension") == "total")
    missing_total = zero.join(has_total.select("dimension"), "dimension", "left_anti")
    return agg.select(
        "dimension", "value", F.col("files").cast("long"), F.col("bytes").cast("long"),
        F.col("rows").cast("long"), F.col("schemas").cast("long"),
    ).unionByName(missing_total)


def schema_drift(catalog: DataFrame) -> DataFrame:
    """Folders whose read files carry more than one distinct fingerprint."""
    return (
        catalog.where(F.col("schema_fingerprint").isNotNull())
        .groupBy("folder")
        .agg(F.count_distinct("schema_fingerprint").alias("schema_count"))
        .where(F.col("schema_count") > 1)
    )


def files_by_size(files: DataFrame) -> DataFrame:
    """Every listed file ranked from the largest down (NULL sizes last, ties by
    path), with its friendly size.

    A global rank needs a total order; it is computed with a range-partitioned
    sort and per-partition offsets (see :func:`lakewarden.operators.keys.dense_ids`)
    rather than a single-partition window.
    """
    from lakewarden.operators.keys import dense_ids

    ranked = dense_ids(
        files.select("file_path", "file_name", "file_size_bytes"),
        [F.col("file_size_bytes").desc_nulls_last(), F.col("file_path").asc()],
        start=0,
        id_col="rank",
    )
    return ranked.select(
        "rank", "file_path", "file_name", "file_size_bytes", friendly_size("file_size_bytes").alias("file_size_friendly")
    )


def largest(files: DataFrame, k: int) -> DataFrame:
    """The rows of the ``k`` largest files: a top-k, so each task keeps only its own
    top k before the final merge."""
    return files.orderBy(F.col("file_size_bytes").desc_nulls_last(), F.col("file_path").asc()).limit(k)


def largest_files(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest files of a catalog with their ranks."""
    top = largest(catalog, k)
    w = Window.orderBy(F.col("file_size_bytes").desc_nulls_last(), F.col("file_path").asc())
    return top.select(
        F.row_number().over(w).cast("long").alias("rank"),
        "file_path",
        "file_name",
        "file_size_friendly",
        "row_count",
    )


def hidden_and_marker_files(files: DataFrame) -> DataFrame:
    """Listed files whose names start with ``_`` (marker) or ``.`` (hidden)."""
    first = F.substring("file_name", 1, 1)
    kind = F.when(first == "_", F.lit("marker")).when(first == ".", F.lit("hidden"))
    return files.select("file_path", "file_name", kind.alias("kind"), "file_size_bytes").where(
        F.col("kind").isNotNull()
    )


def empty_files(catalog: DataFrame) -> DataFrame:
    """Read files with no rows: ``empty`` without fields, ``header_only`` with."""
    return catalog.where((F.col("scan_status") == "success") & (F.col("row_count") == 0)).select(
        "file_path",
        F.when(F.col("column_count") == 0, F.lit("empty")).otherwise(F.lit("header_only")).alias("kind"),
        "column_count",
        "file_size_bytes",
    )


def read_error_report(files: DataFrame, status: DataFrame) -> DataFrame:
    """Unreadable files grouped by extension and the first line of their error
    (with the file's own path removed), with counts and an example path."""
    j = files.join(status.where(F.col("scan_status") == "read_error"), "file_path")
    first_line = F.substring_index(F.coalesce(F.col("scan_error"), F.lit("")), "\n", 1)
    head = F.replace(first_line, F.col("file_path"), F.lit(""))
    return (
        j.select(
            file_extension(F.col("file_name")).alias("file_extension"),
            head.alias("error_head"),
            "file_path",
            F.coalesce("file_size_bytes", F.lit(0)).alias("b"),
        )
        .groupBy("file_extension", "error_head")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("b").cast("long").alias("total_bytes"),
            F.min("file_path").alias("example_path"),
        )
    )


def column_name_collisions(read_ok: DataFrame, fields: DataFrame) -> DataFrame:
    """Fields of one file whose names are equal after lower-casing."""
    from lakewarden.operators.catalog import unique_fields

    f = unique_fields(fields).join(read_ok, "file_path", "left_semi")
    return (
        f.groupBy("file_path", F.lower("column_name").alias("lowered_name"))
        .agg(F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("_p"))
        .where(F.size("_p") > 1)
        .select(
            "file_path",
            "lowered_name",
            F.transform("_p", lambda x: x["position"]).alias("positions"),
            F.transform("_p", lambda x: x["column_name"]).alias("names"),
        )
    )


def fingerprint_type_mismatch(read_ok: DataFrame, fields: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Fingerprint groups whose files differ in exact ordered (name, type) schema."""
    from lakewarden.operators.catalog import _sorted_fields, unique_fields

    exact = _sorted_fields(unique_fields(fields).join(read_ok, "file_path", "left_semi")).select(
        "file_path",
        F.transform("_fields", lambda x: F.struct(x["column_name"], x["column_type"])).alias("exact"),
    )
    j = fingerprints.join(exact, "file_path", "left").select(
        "file_path",
        "schema_fingerprint",
        F.coalesce("exact", F.array().cast("array<struct<column_name:string,column_type:string>>")).alias("exact"),
    )
    return (
        j.groupBy("schema_fingerprint")
        .agg(F.count(F.lit(1)).alias("file_count"), F.count_distinct(F.sha2(F.to_json("exact"), 256)).alias("schema_count"))
        .where(F.col("schema_count") > 1)
    )


def null_rate_by_folder(read_ok: DataFrame, files: DataFrame, fields: DataFrame, cells: DataFrame) -> DataFrame:
    """Null rate of each column name across the read files of each folder.

    Cells count (row, position) pairs whose field has the name; a missing cell
    is a null. Built from per-file row and non-null counts (one pass over the
    cells), so there is no cell-level join.
    """
    from lakewarden.functions.formatting import pct_half_up
    from lakewarden.operators.catalog import cell_counts, unique_fields

    counted = cell_counts(cells)
    rows = F.coalesce(F.element_at("_cnt", F.lit(0)), F.lit(0)).cast("long")
    per = (
        unique_fields(fields)
        .join(read_ok, "file_path", "left_semi")
        .join(files.select("file_path"), "file_path", "left_semi")
        .join(counted, "file_path")
        .select(
            parent_folder(F.col("file_path")).alias("folder"),
            "column_name",
            rows.alias("c"),
            (rows - F.coalesce(F.element_at(F.col("_cnt"), F.col("position")), F.lit(0))).alias("n"),
        )
    )
    return (
        per.groupBy("folder", "column_name")
        .agg(F.sum("c").cast("long").alias("cells"), F.sum("n").cast("long").alias("nulls"))
        .where(F.col("cells") > 0)
        .withColumn("null_pct", pct_half_up("nulls", "cells"))
    )
