"""Scan a real lake folder: its files' rows as one table, and its catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewarden.functions.formatting import ts_lit
from lakewarden.functions.paths import file_extension
from lakewarden.operators import catalog as cat
from lakewarden.operators.redelivery import same_data
from lakewarden.plans.scan import VIEW_NAME
from lakewarden.sources import store
from lakewarden.sources.filesystem import list_lake
from lakewarden.sources.footers import parquet_profile
from lakewarden.sources.records import Records, as_record, load_records
from lakewarden.sources.tables import materialize, storage_root


def _read_lake(spark: SparkSession, root: str) -> tuple[DataFrame, Records]:
    """The files below ``root`` and what they hold, with paths relative to it."""
    base = root.rstrip("/")
    entries = list_lake(spark, base).where(~F.col("is_directory")).withColumn("extension", file_extension(F.col("file_name")))
    files = materialize(entries, "files")
    relative = lambda rows: rows.withColumn("file_path", F.substring("file_path", len(base) + 2, 1 << 30))
    return relative(files), Records(*map(relative, load_records(spark, files)))


def load_lake_files(spark: SparkSession, root: str, table: str = "lake_records") -> DataFrame:
    """(object_path, record) for every data row of every readable file below ``root``.

    ``record`` is a JSON object with a member per column. The rows are stored as the
    table ``table`` and the files that could not be read, with their errors, as
    ``<table>_errors``.
    """
    _, found = _read_lake(spark, root)
    errors = found.reads.where("error is not null").select(F.col("file_path").alias("object_path"), "error")
    store.save_table(errors, f"{storage_root(spark)}/tables/{table}_errors", f"{table}_errors")
    return store.save_table(found.rows.select(F.col("file_path").alias("object_path"), as_record(F.col("members")).alias("record")), f"{storage_root(spark)}/tables/{table}", table)


def lake_inventory(spark: SparkSession, root: str, as_of: str = cat.DEFAULT_AS_OF, n: int = 5, table: str = "lake_inventory") -> DataFrame:
    """The catalog of a real folder: one row per file below ``root``, whatever its state.

    ``scan_status`` is ``read_error`` for a supported file that does not open and
    ``partial_error`` for one that opens but breaks while its rows are read; that one
    keeps its schema and the row count it states. The catalog is stored as the table
    ``table``, and its summary is the view ``file_metadata``.
    """
    files, found = _read_lake(spark, root)
    supported = F.col("extension").isin(cat.SUPPORTED_EXTENSIONS)
    opened = F.coalesce("opened", F.lit(False))
    outcome = F.when(~supported, "unsupported_format").when(~opened, "read_error").when(F.col("error").isNotNull(), "partial_error").otherwise("success")
    status = materialize(
        files.join(found.reads, "file_path", "left").select(
            "file_path", supported.alias("is_supported"), F.when(supported & opened, F.substring("extension", 2, 100)).alias("format_read_as"), outcome.alias("scan_status"),
            F.when(supported, F.when(F.col("opened").isNull(), "no reader for this format").otherwise(F.col("error"))).alias("scan_error"), "stated_rows",
        ),
        "status",
    )
    schemas = cat.describe_schema(status.where("format_read_as is not null").select("file_path"), found.fields)
    profile = cat.file_profile(cat.read_files(status), found.fields, cat.position_counts(found.rows))
    stated = status.where("scan_status = 'partial_error'").select("file_path", F.col("stated_rows").alias("row_count"))
    order = F.row_number().over(Window.partitionBy("file_path").orderBy("members"))
    samples = found.rows.withColumn("_rank", order).where(F.col("_rank") <= n).groupBy("file_path").agg(F.collect_list(as_record(F.col("members"))).alias("sample_values"))
    catalog = cat.catalog_rows(files, status.drop("stated_rows"), schemas, profile.unionByName(stated, allowMissingColumns=True), samples, ts_lit(as_of))
    stored = store.save_table(catalog, f"{storage_root(spark)}/tables/{table}", table)
    cat.catalog_view(stored).createOrReplaceTempView(VIEW_NAME)
    return stored


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """(object_path, same_as, row_count) for every file below ``root`` whose data
    another file holds too, in whatever format and order of rows or columns.

    ``same_as`` is the smallest path with that data.
    """
    _, found = _read_lake(spark, root)
    return same_data(found.rows.withColumnRenamed("file_path", "object_path"))


def profile_parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """(object_path, row_count, null_columns, from_footer, error) for every .parquet file
    below ``root``, from the footers wherever they tell enough."""
    base = root.rstrip("/")
    files = materialize(list_lake(spark, base).where(~F.col("is_directory") & (file_extension(F.col("file_name")) == ".parquet")), "files")
    return parquet_profile(files).withColumnRenamed("file_path", "object_path").withColumn("object_path", F.substring("object_path", len(base) + 2, 1 << 30))
