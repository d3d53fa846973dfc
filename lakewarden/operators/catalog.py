"""The lake catalog: one row per listed file with its status, schema and profile.

Inputs are DataFrames describing what a scan found:

* ``files`` - the current listing (:func:`lakewarden.sources.listing.current_listing`).
* ``reads`` - open attempts: ``file_path, attempted_at, error_message``.
* ``fields`` - columns an open found: ``file_path, position, column_name,
  column_type, nullable``.
* ``cells`` - cell values: ``file_path, row_no, position, value``.

Everything is keyed by ``file_path`` and computed with grouped aggregates, so a
lake of a million files costs a few shuffles, not a job per file. Large files
never become one group: cells are first reduced per (file, row), which spreads
even a file holding a large share of all cells over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.formatting import friendly_size, pct_half_up, ts_lit
from lakewarden.functions.paths import file_extension, parent_folder, partition_keys
from lakewarden.functions.schema import fingerprint_of_names, json_string_or_null

# Extensions the scanner opens, each read by the reader of the same name.
SUPPORTED_EXTENSIONS = [".csv", ".tsv", ".parquet", ".json", ".delta", ".avro", ".orc"]

DEFAULT_AS_OF = "2025-01-01 00:00:00"


def decided_reads(reads: DataFrame) -> DataFrame:
    """Per path, the attempt that decides its status: the latest one, where a
    failed attempt beats a clean one at the same time. Repeated rows are one.

    Columns: file_path, attempted_at, failed, error_message.
    """
    pick = F.max(
        F.struct(
            F.col("attempted_at"),
            F.col("error_message").isNotNull().alias("failed"),
            F.col("error_message"),
        )
    ).alias("_d")
    return reads.groupBy("file_path").agg(pick).select(
        "file_path", "_d.attempted_at", "_d.failed", "_d.error_message"
    )


def scan_status(files: DataFrame, reads: DataFrame) -> DataFrame:
    """Classify each listed file: ``unsupported_format``, ``read_error`` or
    ``success``, with the reader's format and the deciding error text.

    A supported file with no attempt is a ``read_error`` with no message.
    Columns: file_path, is_supported, format_read_as, scan_status, scan_error.
    """
    ext = file_extension(F.col("file_name"))
    decided = decided_reads(reads)
    # Both have a row per file, too many for the driver to collect and broadcast.
    j = files.select("file_path", "file_name").join(decided.hint("shuffle_hash"), "file_path", "left")
    supported = ext.isin(SUPPORTED_EXTENSIONS)
    status = (
        F.when(~supported, F.lit("unsupported_format"))
        .when(F.col("attempted_at").isNull() | F.col("failed"), F.lit("read_error"))
        .otherwise(F.lit("success"))
    )
    return j.select(
        "file_path",
        supported.alias("is_supported"),
        F.when(status == "success", F.substring(ext, 2, 1 << 20)).alias("format_read_as"),
        status.alias("scan_status"),
        F.when(status == "read_error", F.col("error_message")).alias("scan_error"),
    )


def read_files(status: DataFrame) -> DataFrame:
    """Paths of the files that opened successfully."""
    return status.where(F.col("scan_status") == "success").select("file_path")


def unique_fields(fields: DataFrame) -> DataFrame:
    """``fields`` with repeated (file_path, position) copies made one."""
    return fields.dropDuplicates(["file_path", "position"])


def _sorted_fields(fields: DataFrame) -> DataFrame:
    """Per file, its fields as an array of structs sorted by position."""
    item = F.struct("position", "column_name", "column_type", "nullable")
    return fields.groupBy("file_path").agg(F.array_sort(F.collect_list(item)).alias("_fields"))


def describe_schema(read_ok: DataFrame, fields: DataFrame) -> DataFrame:
    """Column count, ordered names, ``name: type`` strings, schema JSON and the
    schema fingerprint of every successfully read file (files with no fields
    get a count of 0 and empty lists).

    Columns: file_path, column_count, column_names, column_types, schema_json,
    schema_fingerprint.
    """
    per_file = _sorted_fields(unique_fields(fields).join(read_ok, "file_path", "left_semi"))
    j = read_ok.join(per_file, "file_path", "left")
    fl = F.coalesce(
        F.col("_fields"),
        F.array().cast("array<struct<position:int,column_name:string,column_type:string,nullable:boolean>>"),
    )
    names = F.transform(fl, lambda f: f["column_name"])
    types = F.transform(fl, lambda f: F.concat(f["column_name"], F.lit(": "), f["column_type"]))
    schema = F.to_json(
        F.struct(
            F.lit("struct").alias("type"),
            F.transform(
                fl,
                lambda f: F.struct(
                    f["column_name"].alias("name"),
                    f["column_type"].alias("type"),
                    f["nullable"].alias("nullable"),
                ),
            ).alias("fields"),
        )
    )
    return j.select(
        "file_path",
        F.size(fl).cast("int").alias("column_count"),
        names.alias("column_names"),
        types.alias("column_types"),
        schema.alias("schema_json"),
        fingerprint_of_names(names).alias("schema_fingerprint"),
    )


def row_sets(cells: DataFrame) -> DataFrame:
    """One row per distinct (file_path, row_no) with the set of positions that
    hold a non-null cell. Repeated cell copies collapse here."""
    filled = F.collect_set(F.when(F.col("value").isNotNull(), F.col("position")))
    return cells.groupBy("file_path", "row_no").agg(filled.alias("filled"))


def position_counts(rows: DataFrame) -> DataFrame:
    """Per file, one map: position -> rows with a non-null cell there, plus
    the key 0 -> number of rows. ``rows`` has one row per data row with its
    ``filled`` positions; the map has one entry per column, so it stays small
    whatever the file's size.

    Columns: file_path, _cnt.
    """
    counted = rows.select("file_path", F.explode(F.concat(F.array(F.lit(0)), F.col("filled"))).alias("position"))
    return _count_maps(counted.groupBy("file_path", "position").agg(F.count(F.lit(1)).alias("n")))


def _count_maps(counted: DataFrame) -> DataFrame:
    return counted.groupBy("file_path").agg(F.map_from_entries(F.collect_list(F.struct("position", "n"))).alias("_cnt"))


def cell_counts(cells: DataFrame) -> DataFrame:
    """``position_counts`` of the rows that ``cells`` make up, repeated copies counted once.

    Each 64 neighbouring rows of a file share one number per position, with a bit for
    every row that has a value there. Tasks combine the bits of their cells before the
    shuffle, so far fewer entries move than there are rows, and none holds a list.
    """
    bit = F.coalesce(F.expr("shiftleft(1L, cast(row_no & 63 as int))"), F.lit(1).cast("long"))
    at = F.when(F.col("value").isNotNull() & F.col("position").isNotNull(), F.array(F.lit(0), F.col("position"))).otherwise(F.array(F.lit(0)))
    marks = cells.select("file_path", F.shiftright("row_no", 6).alias("block"), bit.alias("bit"), F.explode(at).alias("position"))
    bits = marks.groupBy("file_path", "block", "position").agg(F.bit_or("bit").alias("bits"))
    return _count_maps(bits.groupBy("file_path", "position").agg(F.sum(F.bit_count("bits")).alias("n")))


def file_profile(read_ok: DataFrame, fields: DataFrame, counted: DataFrame) -> DataFrame:
    """Per read file: exact row count, null percentage per column and the
    columns holding any null.

    ``counted`` holds each file's rows and filled positions, as :func:`cell_counts` or
    :func:`position_counts` gives them; the rest is null. Percentages round half up to 2 decimals on the exact
    ratio; for a repeated name the last position's entry is kept in the map.
    ``has_nulls_in_cols`` lists every field with a null, in position order, or
    is NULL when none has. Both are NULL for a file with no rows.

    Columns: file_path, row_count, null_pct_per_col, has_nulls_in_cols.
    """
    flds = _sorted_fields(unique_fields(fields).join(read_ok, "file_path", "left_semi"))
    j = read_ok.join(counted, "file_path", "left").join(flds, "file_path", "left")
    rc = F.coalesce(F.element_at("_cnt", F.lit(0)), F.lit(0)).cast("long")
    fl = F.coalesce(
        F.col("_fields"),
        F.array().cast("array<struct<position:int,column_name:string,column_type:string,nullable:boolean>>"),
    )
    items = F.transform(
        fl,
        lambda f: F.struct(
            f["position"].alias("position"),
            f["column_name"].alias("column_name"),
            (rc - F.coalesce(F.element_at(F.col("_cnt"), f["position"]), F.lit(0))).alias("nulls"),
        ),
    )
    staged = j.select("file_path", rc.alias("row_count"), items.alias("_f"))

    def last_of_name(x: Column) -> Column:
        later = F.filter(F.col("_f"), lambda y: (y["column_name"] == x["column_name"]) & (y["position"] > x["position"]))
        return F.size(later) == 0

    kept = F.filter(F.col("_f"), last_of_name)
    pct_map = F.map_from_arrays(
        F.transform(kept, lambda x: x["column_name"]),
        F.transform(kept, lambda x: pct_half_up(x["nulls"], F.col("row_count"))),
    )
    null_names = F.transform(F.filter(F.col("_f"), lambda x: x["nulls"] > 0), lambda x: x["column_name"])
    has_rows = F.col("row_count") > 0
    return staged.select(
        "file_path",
        "row_count",
        F.when(has_rows, pct_map).alias("null_pct_per_col"),
        F.when(has_rows & (F.size(null_names) > 0), null_names).alias("has_nulls_in_cols"),
    )


def first_cells(cells: DataFrame, n: int) -> DataFrame:
    """The cells of each file's first ``n`` rows, those of the smallest ``row_no``.

    The rank filter is applied in each task before the shuffle (a partial
    window-group limit), so only ``n`` rows per file and task move.
    """
    w = Window.partitionBy("file_path").orderBy("row_no")
    return cells.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n).drop("_rank")


def file_previews(read_ok: DataFrame, fields: DataFrame, cells: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows (smallest ``row_no``) of each read file as JSON.

    Each object has one member per field in position order, named by the
    column name, holding the cell text as a JSON string or ``null``; repeated
    names give repeated members. Files with no rows give no output.

    Columns: file_path, row_no, sample_json.
    """
    first = (
        first_cells(cells, n)
        .join(read_ok, "file_path", "left_semi")
        .groupBy("file_path", "row_no")
        .agg(F.map_from_entries(F.collect_list(F.struct("position", "value"))).alias("_v"))
    )
    flds = _sorted_fields(unique_fields(fields).join(read_ok, "file_path", "left_semi"))
    j = first.join(flds, "file_path", "left")
    fl = F.coalesce(
        F.col("_fields"),
        F.array().cast("array<struct<position:int,column_name:string,column_type:string,nullable:boolean>>"),
    )
    members = F.transform(
        fl,
        lambda f: F.concat(
            json_string_or_null(f["column_name"]), F.lit(":"), json_string_or_null(F.element_at(F.col("_v"), f["position"]))
        ),
    )
    return j.select(
        "file_path", "row_no", F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).alias("sample_json")
    )


def partition_columns(files: DataFrame) -> DataFrame:
    """Partition keys implied by ``key=value`` folders of each file's path."""
    return files.select("file_path", partition_keys(F.col("file_path")).alias("partition_columns"))


CATALOG_COLUMNS = [
    "file_name", "file_path", "folder", "file_extension", "file_size_bytes", "file_size_friendly",
    "is_supported", "format_read_as", "row_count", "column_count", "column_names", "column_types",
    "schema_json", "schema_fingerprint", "has_nulls_in_cols", "null_pct_per_col", "sample_values",
    "partition_columns", "scan_timestamp", "scan_status", "scan_error",
]


def build_catalog(
    files: DataFrame,
    reads: DataFrame,
    fields: DataFrame,
    cells: DataFrame,
    as_of: Column | str = DEFAULT_AS_OF,
    n: int = 5,
    status: DataFrame | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """The catalog: one timestamped row per listed file, whatever its status.

    Schema, fingerprint, profile and preview fields are filled only for files
    that opened successfully. ``as_of`` stamps every row. ``status`` may pass
    an already computed :func:`scan_status` of ``files``. ``counted`` may pass the
    :func:`cell_counts` of all cells; ``cells`` then needs the :func:`first_cells` only.
    """
    as_of_col = ts_lit(as_of) if isinstance(as_of, str) else as_of
    if status is None:
        status = scan_status(files, reads)
    ok = read_files(status)
    desc = describe_schema(ok, fields)
    prof = file_profile(ok, fields, cell_counts(cells) if counted is None else counted)
    samples = (
        file_previews(ok, fields, cells, n)
        .groupBy("file_path")
        .agg(F.array_sort(F.collect_list(F.struct("row_no", "sample_json"))).alias("_s"))
        .select("file_path", F.transform("_s", lambda x: x["sample_json"]).alias("sample_values"))
    )
    return catalog_rows(files, status, desc, prof, samples, as_of_col)


def catalog_rows(files: DataFrame, status: DataFrame, desc: DataFrame, prof: DataFrame, samples: DataFrame, as_of: Column) -> DataFrame:
    """The catalog's columns for every row of ``files``, from its parts keyed by file_path."""
    j = (
        files.join(status, "file_path", "left")
        .join(desc, "file_path", "left")
        .join(prof, "file_path", "left")
        .join(samples, "file_path", "left")
    )
    return j.select(
        "file_name",
        "file_path",
        parent_folder(F.col("file_path")).alias("folder"),
        file_extension(F.col("file_name")).alias("file_extension"),
        "file_size_bytes",
        friendly_size("file_size_bytes").alias("file_size_friendly"),
        "is_supported",
        "format_read_as",
        "row_count",
        "column_count",
        "column_names",
        "column_types",
        "schema_json",
        "schema_fingerprint",
        "has_nulls_in_cols",
        "null_pct_per_col",
        "sample_values",
        partition_keys(F.col("file_path")).alias("partition_columns"),
        as_of.alias("scan_timestamp"),
        "scan_status",
        "scan_error",
    )


def catalog_view(catalog: DataFrame) -> DataFrame:
    """The 16-column summary: list and map columns as JSON text (NULL when NULL
    or empty) and the scan time as ISO 8601 text in UTC."""

    def json_or_null(c: str, is_map: bool = False) -> Column:
        empty = F.size(F.map_keys(F.col(c))) == 0 if is_map else F.size(F.col(c)) == 0
        return F.when(F.col(c).isNotNull() & ~empty, F.to_json(F.col(c)))

    return catalog.select(
        "file_name",
        "folder",
        "file_extension",
        "file_size_bytes",
        "file_size_friendly",
        "format_read_as",
        "row_count",
        "column_count",
        json_or_null("column_names").alias("column_names"),
        json_or_null("column_types").alias("column_types"),
        "schema_fingerprint",
        json_or_null("has_nulls_in_cols").alias("has_nulls_in_cols"),
        json_or_null("null_pct_per_col", is_map=True).alias("null_pct_per_col"),
        "scan_status",
        "scan_error",
        F.date_format(F.col("scan_timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("scan_timestamp"),
    )
