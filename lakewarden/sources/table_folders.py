"""Real table folders of Parquet files: what they hold, and reading one as a table.

Each folder directly under ``<root>/tables`` is a table of all Parquet files below it, at
any depth. Folders named ``key=value`` give the table a column, others just hold files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.sources.filesystem import list_lake
from lakewarden.sources.readers import file_schemas, glob_escape, spark_path
from lakewarden.sources.records import narrowest_type, text_as, text_types
from lakewarden.sources.tables import materialize

NULL_KEY = "__HIVE_DEFAULT_PARTITION__"
#: Names that differ in case are different columns, and a time without a zone is UTC.
READ_SETTINGS = {"spark.sql.caseSensitive": "true", "spark.sql.parquet.inferTimestampNTZ.enabled": "false"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@dataclass
class TableFolders:
    """``names``: table_name. ``files``: table_name, file_path, folder (below the root),
    file_name, file_size_bytes. ``footers``: what each file says about itself."""

    base: str
    names: DataFrame
    files: DataFrame
    footers: DataFrame


def find_tables(spark: SparkSession, root: str) -> TableFolders:
    base = f"{root.rstrip('/')}/tables"
    below = F.substring("file_path", len(base) + 2, 1 << 30)
    entries = materialize(list_lake(spark, base).withColumn("table_name", F.substring_index(below, "/", 1)), "entries")
    names = entries.where(F.col("is_directory") | below.contains("/")).select("table_name").distinct()
    parquet = entries.where(~F.col("is_directory") & F.col("file_name").endswith(".parquet") & below.contains("/"))
    folder = F.concat(F.lit("tables/"), F.regexp_replace(below, r"/[^/]*\z", ""))
    files = materialize(parquet.select("table_name", "file_path", folder.alias("folder"), "file_name", "file_size_bytes"), "files")
    footers = materialize(file_schemas(files, "parquet").join(files.select("file_path", "table_name"), "file_path"), "footers")
    return TableFolders(base, names, files, footers)


def _comparable_type(text: Column) -> Column:
    """A footer's type text without what does not change a column's type in Spark."""
    for pattern, plain in ((r"timestamp\[[^\]]*\]", "timestamp"), (r"list<\w+: ", "list<"), (" not null", ""), ("large_", "")):
        text = F.regexp_replace(text, pattern, plain)
    return text


def table_health(tables: TableFolders) -> DataFrame:
    """(table_name, error, rows, columns, keys) per table, from file names and footers alone.

    ``error`` says why the files cannot form a table: there are none, one does not open or
    two give a column different types. ``columns`` lists the names by first appearance
    and ``keys`` the key=value columns with the narrowest type that fits all values.
    """
    cells = tables.footers.select("table_name", "file_path", F.posexplode(F.arrays_zip("column_names", "column_types")).alias("position", "c"))
    columns = cells.groupBy("table_name", F.col("c.column_names").alias("name")).agg(
        F.min(F.struct("file_path", "position")).alias("at"), F.array_sort(F.collect_set(_comparable_type(F.col("c.column_types")))).alias("types")
    )
    clash = F.when(F.size("types") > 1, F.concat(F.lit("column "), "name", F.lit(" is stored as "), F.array_join("types", " and ")))
    merged = columns.groupBy("table_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "name"))), lambda c: c["name"]).alias("columns"), F.min(clash).alias("clash")
    )

    segments = tables.files.select("table_name", F.posexplode(F.split("folder", "/")).alias("depth", "segment")).where(F.col("segment").contains("="))
    value = key_value(F.regexp_replace("segment", "^[^=]*=", ""))
    keyed = segments.select("table_name", "depth", F.substring_index("segment", "=", 1).alias("name"), value.alias("value"))
    fits = [F.bool_and(F.when(F.col("value").isNotNull(), fit)).alias(kind) for kind, fit in text_types(F.col("value")).items()]
    typed = keyed.groupBy("table_name", "name").agg(F.min("depth").alias("depth"), *fits).withColumn("type", narrowest_type())
    keys = typed.groupBy("table_name").agg(F.array_sort(F.collect_list(F.struct("depth", "name", "type"))).alias("keys"))

    opened = tables.footers.groupBy("table_name").agg(F.min("error").alias("broken"), F.sum("footer_rows").alias("rows"), F.lit(True).alias("has_files"))
    error = F.when(F.col("has_files").isNull(), "no Parquet files").otherwise(F.coalesce("broken", "clash"))
    joined = tables.names.join(opened, "table_name", "left").join(merged, "table_name", "left").join(keys, "table_name", "left")
    return joined.select("table_name", error.alias("error"), "rows", "columns", "keys")


def key_value(text: Column) -> Column:
    """The value that a key=value folder stands for."""
    return F.nullif(F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text), F.lit(NULL_KEY))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """All Parquet files below ``folder`` with their merged columns, without those of key=value folders."""
    return spark.read.options(mergeSchema=True, recursiveFileLookup=True, pathGlobFilter="*.parquet").parquet(glob_escape(folder))


def read_table(spark: SparkSession, folder: str, keys: list[tuple[str, str]]) -> DataFrame:
    """The table in ``folder``; ``keys`` are the names and types of its key=value columns."""
    rows, path = read_files(spark, folder), spark_path(F.col("_metadata.file_path"))
    values = {name: F.regexp_extract(path, rf".*/\Q{name}\E=([^/]*)/", 1) for name, _ in keys}
    found = {name: text_as(F.when(path.contains(f"/{name}="), key_value(values[name])), kind) for name, kind in keys}
    return rows.select(*(F.col(f"`{c.replace('`', '``')}`") for c in rows.columns if c not in found), *(value.alias(name) for name, value in found.items()))
