"""Find the smallest sets of columns that identify every row of a table.

Two rows that agree in a set of columns refute it, wherever they are found. Sets
are therefore tried on parts of the table first, where most fail, and only those
left are checked against all rows. A part holds all rows that share some values of
one column, so rows that agree in a set with that column are found there together.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, FractionalType, MapType, StructType

from lakewarden.sources.tables import materialize

FIRST_SAMPLE = 20_000
_GROWTH = 20
_SETS_AT_ONCE = 50
_FEW = 1000


def _value_text(value: Column, kind: DataType) -> Column:
    """Text that is equal for equal values; -0.0 is 0.0."""
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    return (value + F.lit(0).cast(kind) if isinstance(kind, FractionalType) else value).cast("string")


def _digest(columns: tuple[int, ...]) -> Column:
    """16 bytes that tell the values of ``columns`` apart."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.array(*[F.col(f"c{i}") for i in columns])), 256)), 1, 16)


def _unique_sets(rows: DataFrame, sets: list[tuple[int, ...]], at_once: int = _SETS_AT_ONCE) -> list[tuple[int, ...]]:
    """The ``sets`` of positions in which no two of the ``rows`` (columns c0, c1...) agree."""
    repeated = set()
    for at in range(0, len(sets), at_once):
        part = sets[at : at + at_once]
        values = [F.struct(F.lit(at + k).alias("set"), _digest(columns).alias("key")) for k, columns in enumerate(part)]
        keys = rows.select(F.inline(F.array(*values)))
        repeated |= {r["set"] for r in keys.groupBy("set", "key").count().where("count > 1").select("set").distinct().collect()}
    return [columns for k, columns in enumerate(sets) if k not in repeated]


def composite_keys(table: DataFrame, table_name: str, max_columns: int = 3) -> DataFrame:
    """(table_name, key_columns, column_count): every minimal key of up to ``max_columns`` columns.

    A key's columns hold no null and no two rows agree in all of them; no smaller part of
    it is a key. A table without rows or with a repeated row has none.
    """
    spark = table.sparkSession
    names = table.columns
    plain = table.toDF(*[f"c{i}" for i in range(len(names))])
    rows = plain.select(*[_value_text(plain[f.name], f.dataType).alias(f.name) for f in plain.schema])
    counts = rows.agg(F.count("*"), *[F.count(c) for c in rows.columns], *[F.approx_count_distinct(c) for c in rows.columns]).first()
    full = [i for i in range(len(names)) if counts[0] and counts[i + 1] == counts[0]]
    distinct = dict(enumerate(counts[len(names) + 1 :]))

    parts: dict[tuple[int, int], DataFrame] = {}

    def part(column: int, size: int) -> DataFrame:
        """About ``size`` rows: all those with some of the values of ``column``, or any
        rows if it has few values, which a part cannot share evenly."""
        if distinct[column] < _FEW:
            column = -1
        if (column, size) not in parts:
            drawn = F.pmod(F.xxhash64(f"c{column}"), F.lit(1 << 30)) / (1 << 30) if column >= 0 else F.rand(1)
            share = drawn < size / counts[0]
            parts[column, size] = materialize(rows.where(share), "part")
        return parts[column, size]

    keys: list[tuple[int, ...]] = []
    for length in range(1, max_columns + 1):
        left = [s for s in combinations(full, length) if not any(set(key) <= set(s) for key in keys)]
        size = FIRST_SAMPLE
        while size < counts[0] / _GROWTH**0.5:
            by_column: dict[int, list[tuple[int, ...]]] = {}
            for columns in left:
                by_column.setdefault(max(columns, key=distinct.get), []).append(columns)
            left = [columns for column, sets in by_column.items() for columns in _unique_sets(part(column, size), sets)]
            size *= _GROWTH
        # One set at a time, as the digests of all rows are shuffled for each.
        keys += _unique_sets(rows, sorted(left), 1)
    return spark.createDataFrame(
        [(table_name, [names[i] for i in key], len(key)) for key in keys], "table_name string, key_columns array<string>, column_count int"
    )
