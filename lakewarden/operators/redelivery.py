"""Find files that hold the same rows under another name, format or order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TEXT = r'("(?:[^"\\]|\\.)*+")'
_NAME = rf"^{_TEXT}:"


def plain_number(text: Column) -> Column:
    """A JSON number without exponent and closing zeros, so 1.50, 1.5 and 0.15E1 are
    one text; other values are left as they are."""
    exact = text.try_cast("decimal(38,18)")
    written = F.when(text.rlike(r"^-?[0-9.]+[eE][+-]?[0-9]+\z") & (exact.cast("double") == text.try_cast("double")), exact.cast("string"))
    number = F.coalesce(written, text)
    return F.when(number.rlike(r"^-?[0-9]+\.[0-9]+\z"), F.regexp_replace(number, r"\.?0+\z", "")).otherwise(number)


def plain_value(json: Column) -> Column:
    """The JSON of a value with its numbers written plainly, also inside lists and objects."""
    shorter = F.regexp_replace(json, rf"{_TEXT}|(\.[0-9]*?)0+(?![0-9eE])", "$1$2")
    return F.when(json.rlike(r"^[\[{]"), F.regexp_replace(shorter, rf"{_TEXT}|\.(?![0-9])", "$1")).otherwise(plain_number(json))


def same_data(rows: DataFrame) -> DataFrame:
    """(object_path, same_as, row_count) for the files that share their data.

    ``rows`` has an object_path and the JSON ``members`` of each data row. Rows are
    compared as a multiset, by the sums of two 64-bit hashes per row, so a file of any size
    is one small record after the first aggregate. Columns of one name keep their order.
    """
    name = lambda member: F.regexp_extract(member, _NAME, 1)
    keyed = F.transform("members", lambda m, at: F.struct(name(m).alias("name"), at.alias("at"), plain_value(F.regexp_replace(m, _NAME, "")).alias("value")))
    ordered = F.transform(F.array_sort(keyed), lambda m: F.struct(m["name"], m["value"]))
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), "row").cast("decimal(38,0)"))
    data = rows.select("object_path", ordered.alias("row")).groupBy("object_path").agg(
        F.count("*").alias("row_count"), total("first").alias("first"), total("second").alias("second")
    )
    groups = data.groupBy("row_count", "first", "second").agg(F.min("object_path").alias("same_as"), F.count("*").alias("files")).where("files > 1")
    return data.join(groups, ["row_count", "first", "second"]).select("object_path", "same_as", "row_count")
