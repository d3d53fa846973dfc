"""Columns that could refer to another table's key.

A column refers to a key when each of its values occurs there. Every distinct
value is shuffled once and gathers the names of the columns that hold it. Values
held by the same columns are then counted together, which leaves a few rows from
which all pairs follow, so no two columns are ever joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType

from lakewarden.sources.tables import materialize

_WHOLE_NUMBERS = (ByteType, ShortType, IntegerType, LongType)


def _values(df: DataFrame, table_name: str) -> DataFrame | None:
    """(at, value, is_number) for each row and each whole-number or string column.
    Long texts are represented by a digest."""
    cells = []
    for field in df.schema:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, _WHOLE_NUMBERS):
            value = column.cast("string")
        elif isinstance(field.dataType, StringType):
            value = F.when(F.octet_length(column) > 64, F.concat(F.lit("sha256:"), F.sha2(column, 256))).otherwise(column)
        else:
            continue
        at = F.struct(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"))
        cells.append(F.struct(at.alias("at"), value.alias("value"), F.lit(not isinstance(field.dataType, StringType)).alias("is_number")))
    return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*") if cells else None


def relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, ref_table, ref_column, distinct_count) for each
    column whose non-null values all occur in a key of another table.

    A key has no nulls and a different value in every row. Whole numbers match by
    value and strings exactly; the two never match each other. Columns without
    values refer to nothing.
    """
    cells = reduce(DataFrame.unionByName, [v for name, df in tables.items() if (v := _values(df, name)) is not None])
    counted = cells.groupBy("at", "is_number", "value").agg(F.count("*").alias("rows"))
    # Nulls form a holder of their own, so a column with nulls is not taken for a key.
    holders = counted.groupBy("is_number", "value").agg(F.array_sort(F.collect_list(F.struct("at", (F.col("rows") > 1).alias("repeats")))).alias("held"))
    combined = materialize(holders.groupBy("held", F.col("value").isNull().alias("null")).agg(F.count("*").alias("n")), "holders")

    single = combined.select(F.explode("held").alias("c"), "null", "n")
    columns = single.groupBy("c.at").agg(
        F.sum(F.when(~F.col("null"), F.col("n"))).alias("distinct_count"), F.max(F.col("null") | F.col("c.repeats")).alias("not_key")
    )
    keys = columns.where(~F.col("not_key")).select(F.col("at").alias("key"))
    shared = (
        combined.where(~F.col("null"))
        .select("held", F.explode("held").alias("c"), "n")
        .select(F.col("c.at").alias("at"), F.explode("held.at").alias("key"), "n")
        .where("at.table_name != key.table_name")
        .groupBy("at", "key").agg(F.sum("n").alias("common"))
    )
    return (
        shared.join(keys, "key").join(columns, "at").where("common = distinct_count")
        .select("at.*", F.col("key.table_name").alias("ref_table"), F.col("key.column_name").alias("ref_column"), "distinct_count")
    )
