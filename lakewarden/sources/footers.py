"""Row and null counts of Parquet files from their footers, without reading data.

A footer states the rows of a file, and for each column and row group how many values are
null if the writer recorded it. Files whose footers leave a count open, as for lists and
structs, are read by Spark, so the result is the same for every sound file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.sources.readers import read_typed_files
from lakewarden.sources.tables import materialize

_FOOTER = "file_path string, row_count long, column_names array<string>, null_counts array<long>, error string"


def _leaves(kind: pa.DataType) -> int:
    """How many stored columns a column of this type takes."""
    return sum(_leaves(kind.field(k).type) for k in range(kind.num_fields)) if pa.types.is_nested(kind) else 1


def null_counts(file: pq.ParquetFile) -> list[int | None]:
    """Nulls per column as the footer states them, None where it doesn't."""
    found, at = [], 0
    groups = [group for group in map(file.metadata.row_group, range(file.metadata.num_row_groups)) if group.num_rows]
    for kind in file.schema_arrow.types:
        stated = [None if pa.types.is_nested(kind) else group.column(at).statistics for group in groups]
        known = all(s is not None and s.has_null_count for s in stated)
        found.append(sum(s.null_count for s in stated) if known else None)
        at += _leaves(kind)
    return found


def read_footers(files: DataFrame) -> DataFrame:
    """(file_path, row_count, column_names, null_counts, error) from the footer of each
    Parquet file in ``files`` (file_path)."""

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for path in part["file_path"]:
                try:
                    place, name = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
                    with place.open_input_file(name) as stream:
                        file = pq.ParquetFile(stream)
                        rows.append((path, file.metadata.num_rows, file.schema_arrow.names, null_counts(file), None))
                except (OSError, pa.ArrowException) as err:
                    rows.append((path, None, None, None, (str(err) or type(err).__name__).splitlines()[0]))
            frame = pd.DataFrame(rows, columns=["file_path", "row_count", "column_names", "null_counts", "error"])
            yield frame.assign(row_count=frame["row_count"].astype("Int64"), null_counts=[c and pd.array(c, "Int64") for c in frame["null_counts"]])

    return files.select("file_path").mapInPandas(read, _FOOTER)


def parquet_profile(files: DataFrame) -> DataFrame:
    """(file_path, row_count, null_columns, from_footer, error) per Parquet file in ``files``.

    ``null_columns`` lists the columns that hold nulls, in file order, with their number. A
    file that does not open has an error and no counts. Pages are opened only where
    ``from_footer`` is false, so a broken page under a complete footer goes unnoticed.
    """
    spark = files.sparkSession
    footers = materialize(read_footers(files), "footers")
    open_counts = F.exists("null_counts", lambda n: n.isNull())
    unread = [r["file_path"] for r in footers.where(open_counts).select("file_path").toLocalIterator()]
    stated = footers.where(~F.coalesce(open_counts, F.lit(False))).withColumn("from_footer", F.lit(True))
    found = stated
    if unread:
        nulls = F.transform("non_null_counts", lambda n: F.col("row_count") - n)
        counted = read_typed_files(spark, unread, "parquet").withColumn("null_counts", nulls).withColumn("from_footer", F.lit(False))
        found = stated.unionByName(counted.select(stated.columns))
    columns = F.arrays_zip(F.col("column_names").alias("column_name"), F.col("null_counts").alias("null_count"))
    held = F.transform(F.filter(columns, lambda c: c["null_count"] > 0), lambda c: F.struct(c["column_name"].alias("column_name"), c["null_count"].alias("null_count")))
    return found.select("file_path", "row_count", F.when(F.col("error").isNull(), held).alias("null_columns"), "from_footer", "error")
