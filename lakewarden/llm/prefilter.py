"""Thin out a large table before a join that would shuffle it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has 2**18 words of 64 bits, however many keys there are.
_WORD_BITS = 18


def _word(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - _WORD_BITS)


def _bit(hashed: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(F.lit(63)).cast("int"))


def likely_rows(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """The rows of ``rows`` whose ``key`` may be among the keys of ``wanted``, and few others.

    ``key`` and ``wanted_key`` are 64-bit hashes. No wanted row is lost. The filter is
    broadcast, at most some 10 MB; the more keys it holds, the more other rows pass,
    so the join itself still decides.
    """
    words = wanted.groupBy(_word(wanted_key).alias("_word")).agg(F.bit_or(_bit(wanted_key)).alias("_bits"))
    hashed = rows.withColumn("_key", key)
    passed = hashed.withColumn("_word", _word(F.col("_key"))).join(F.broadcast(words), "_word")
    return passed.where(F.col("_bits").bitwiseAND(_bit(F.col("_key"))) != 0).select(rows.columns)
