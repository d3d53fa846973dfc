"""Column profiles of tables that grow: a new file is read once, an old one not again.

Distinct values cannot be added up over files, but sketches of them can be merged. The
row count, the filled values and a sketch per column are stored for every file, and
the profile of the table is put together from these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from lakewarden.functions.formatting import pct_half_up
from lakewarden.sources.readers import glob_escape
from lakewarden.sources.store import committed_versions, version_path, write_version

#: A file is known by these; a file that was written anew is read again.
_FILE = ["file_path", "file_size", "file_modification_time"]
_STORED = "file_path string, file_size long, file_modification_time timestamp, rows long, columns array<struct<position:int,column_name:string,filled:long,sketch:binary>>"
_PROFILE = "table_name string, column_name string, row_count long, null_count long, null_pct double, distinct_estimate long"


def _digest(value: Column, kind: DataType) -> Column:
    """A number that is the same for equal values, null for null; nested values go by their JSON."""
    nested = isinstance(kind, (ArrayType, MapType, StructType, VariantType))
    return F.when(value.isNotNull(), F.xxhash64(F.to_json(F.struct(value)) if nested else value))


def sketch_files(rows: DataFrame, precision: int = 12) -> DataFrame:
    """One row per source file of ``rows``, a frame read from files: its row count and, per
    column, the filled values and a sketch of 2^``precision`` registers."""
    columns = [(i, field.name, f"_v{i}", _digest(rows[f"`{field.name.replace('`', '``')}`"], field.dataType)) for i, field in enumerate(rows.schema)]
    digests = rows.select(*[F.col(f"_metadata.{name}").alias(name) for name in _FILE], *[digest.alias(at) for _, _, at, digest in columns])
    sketches = [
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"), F.count(at).alias("filled"), F.hll_sketch_agg(at, precision).alias("sketch"))
        for i, name, at, _ in columns
    ]
    return digests.groupBy(_FILE).agg(F.count("*").alias("rows"), F.array(*sketches).alias("columns"))


def growing_profile(spark: SparkSession, folder: str, store_dir: str, table_name: str) -> DataFrame:
    """The column profile of the Parquet files below ``folder``, with distinct estimates.

    Only files that ``store_dir`` does not know yet are read; what they hold is added to it
    as one version, so a run that stops midway adds nothing. Files that are gone no
    longer count. A column that a file lacks is null in its rows. A table without
    rows gives no rows.
    """
    versions = [version_path(store_dir, v) for v in committed_versions(spark, store_dir)]
    stored = spark.read.schema(_STORED).parquet(*versions) if versions else spark.createDataFrame([], _STORED)
    listed = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.parquet").load(folder)
    current = listed.select("path", *[F.col(f"_metadata.{name}").alias(name) for name in _FILE])
    fresh = [glob_escape(r["path"]) for r in current.join(stored, _FILE, "left_anti").select("path").toLocalIterator()]
    if fresh:
        rows = spark.read.options(mergeSchema=True, basePath=folder).parquet(*fresh)
        stored = stored.unionByName(write_version(sketch_files(rows), store_dir)[1])

    kept = stored.join(current.select(_FILE), _FILE, "left_semi")
    total = kept.agg(F.sum("rows")).first()[0]
    if not total:
        return spark.createDataFrame([], _PROFILE)
    merged = kept.select(F.explode("columns").alias("c")).select("c.*").groupBy("column_name").agg(
        F.max("position").alias("position"),
        (F.lit(total) - F.sum("filled")).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )
    named = merged.withColumns({"table_name": F.lit(table_name), "row_count": F.lit(total).cast("long")}).orderBy("position", "column_name")
    return named.select("table_name", "column_name", "row_count", "null_count", pct_half_up("null_count", "row_count").alias("null_pct"), "distinct_estimate")
