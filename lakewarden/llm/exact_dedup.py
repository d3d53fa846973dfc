"""Exact deduplication through an extendible-hash index in shared files.

A directory maps the leading bits of a 64-bit key to a bucket. It doubles until no
bucket holds more keys than it may, and cells that need no split share a bucket. Rows
find their bucket through the directory. Within it, texts with one key are chained
and told apart by their bytes, so colliding keys never merge different texts. Only
texts whose key occurs more than once are compared; all others need just their key.
"""

from __future__ import annotations

import json
import math
import string
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.prefilter import likely_rows
from lakewarden.sources.tables import materialize

BUCKET_KEYS = 20_000


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalised(text: Column) -> Column:
    """``text`` as it is compared: A-Z lower-cased; null is empty."""
    return lower_ascii(F.coalesce(text, F.lit("")))


def leading_bits(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


@dataclass
class Directory:
    """``cells`` (cell, bucket): the bucket of every value of a key's first ``bits`` bits."""

    bits: int
    cells: DataFrame

    def place(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``bucket`` of their ``key``."""
        return rows.withColumn("cell", leading_bits(F.col("key"), self.bits)).join(self.cells, "cell").drop("cell")


def share_buckets(counts: dict[int, int], bits: int, capacity: int) -> list[tuple[int, int]]:
    """(first cell, cells) of each bucket over 2**bits cells: neighbours share one as
    long as their keys fit in it together."""
    filled = sorted(counts)
    totals = [0, *accumulate(counts[cell] for cell in filled)]
    keys_before = lambda cell: totals[bisect_left(filled, cell)]
    buckets, open_ranges = [], [(0, 1 << bits)]
    while open_ranges:
        first, width = open_ranges.pop()
        if width == 1 or keys_before(first + width) - keys_before(first) <= capacity:
            buckets.append((first, width))
        else:
            open_ranges += [(first, width // 2), (first + width // 2, width // 2)]
    return buckets


def build_directory(keys: DataFrame, capacity: int = BUCKET_KEYS) -> Directory:
    """The directory for the distinct values of ``key``. One count per cell reaches the
    driver, a few for each full bucket."""
    bits = max(0, math.ceil(math.log2(max(keys.count(), 1) / capacity)))
    while True:
        counts = {r["cell"]: r["count"] for r in keys.groupBy(leading_bits(F.col("key"), bits).alias("cell")).count().collect()}
        if max(counts.values(), default=0) <= capacity:
            break
        bits += 1
    buckets = F.from_json(F.lit(json.dumps(share_buckets(counts, bits, capacity))), "array<array<long>>")
    shared = keys.sparkSession.range(1).select(F.explode(buckets).alias("b")).select(F.col("b")[0].alias("bucket"), F.col("b")[1].alias("width"))
    return Directory(bits, shared.select(F.explode(F.sequence("bucket", F.col("bucket") + F.col("width") - 1)).alias("cell"), "bucket"))


def build_index(docs: DataFrame, keyed: DataFrame, id_col: str, text: str, capacity: int) -> tuple[DataFrame, Directory]:
    """The stored index (bucket, key, text_sha256, keep_id, group_size), one row per
    distinct text, in files that each hold a range of buckets; and its directory.

    ``keyed`` has the (doc_id, key, text_sha256) of ``docs``.
    """
    merged = keyed.groupBy("key").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.min("text_sha256").alias("text_sha256"))
    keys = materialize(merged, "keys")
    directory = build_directory(keys, capacity)
    shared = materialize(keys.where("group_size > 1").select("key"), "shared_keys")
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text)).alias("text")).withColumn("key", F.xxhash64("text"))
    chained = (
        likely_rows(texts, F.col("key"), shared, F.col("key"))
        .join(shared, "key", "left_semi")
        .groupBy("key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"))
    )
    entries = directory.place(keys.where("group_size = 1").unionByName(chained))
    return materialize(entries.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "index"), directory


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", capacity: int = BUCKET_KEYS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty. The largest doc_id of a group stays. Rows that repeat that id are the
    same document and are all marked kept, and so is a group that has no ids.
    """
    body = normalised(F.col(text))
    keyed = materialize(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(body).alias("key"), F.sha2(body, 256).alias("text_sha256")), "keyed")
    index, directory = build_index(docs, keyed, id_col, text, capacity)
    return directory.place(keyed).join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
