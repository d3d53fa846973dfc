"""Similarity join of documents on their word n-gram sets.

MinHash bands find candidates, and full n-gram sets decide. Documents with the
same set of n-grams form one class, so exact copies never multiply pairs. Bands
shuffle class ids only; one text is read again for each class that shares a band with
another. A large band bucket is compared in square blocks, and each block returns
counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.components import connected_components
from lakewarden.llm.prefilter import likely_rows
from lakewarden.llm.word_hashing import ngrams, text_tokens
from lakewarden.sources.tables import materialize

BLOCK = 512
_ROWS_PER_TASK_GROUP = 2000
_NGRAMS_PER_TASK_GROUP = 4_000_000
_COLUMNS_AT_ONCE = 8192


def band_plan(threshold: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """(bands, rows): the most selective banding whose chance to find a pair at
    ``threshold`` is at least ``recall``."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        for bands in range(1, most_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                best = (bands, rows)
                break
    return best


def _shingles(tokens: np.ndarray, n: int) -> np.ndarray:
    return np.unique(ngrams(tokens, n))


def _set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit id of a set, whatever its order."""
    return int(((shingles ^ (shingles >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)).sum(dtype=np.uint64).astype(np.int64))


def _band_hashes(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the set's MinHash signature."""
    random = np.random.default_rng(20_240_601)
    factors = random.integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    signature = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        np.minimum(signature, (factors[:, None] * part[None, :]).min(1), out=signature)
    out = np.zeros(bands, np.uint64)
    for k in range(rows):
        out = (out ^ signature[k::rows]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out.astype(np.int64)


def signatures(docs: DataFrame, id_col: str, text: str, n: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, text_hash, set_id, ngrams, bands) per row; text without words has a null set_id."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, found = [], [], []
            for tokens in text_tokens(batch.column(2).to_pylist()):
                shingles = _shingles(tokens, n)
                ids.append(_set_id(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                found.append(_band_hashes(shingles, bands, rows) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "set_id", "ngrams", "bands"],
            )

    return _hashed(docs, id_col, text).mapInArrow(sign, "doc_id long, text_hash long, set_id long, ngrams long, bands array<long>")


def _hashed(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` shares with each of ``right``."""
    values = np.concatenate(left + right)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left + right])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.concatenate(([True], values[1:] != values[:-1])) if len(values) else np.empty(0, bool)
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column, minlength=1)[column] > 1 if len(values) else fresh
    column, owner = column[shared], owner[shared]
    total = np.zeros((len(left), len(right)), np.float32)
    if not len(column):
        return total
    column = np.cumsum(np.concatenate(([0], (column[1:] != column[:-1]).astype(np.int64))))
    for at in range(0, column[-1] + 1, _COLUMNS_AT_ONCE):
        first, last = np.searchsorted(column, (at, at + _COLUMNS_AT_ONCE))
        width = min(_COLUMNS_AT_ONCE, column[-1] + 1 - at)
        table = np.zeros((len(left) + len(right), width), np.float32)
        table[owner[first:last], column[first:last] - at] = 1
        total += table[: len(left)] @ table[len(left) :].T
    return total


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest index connected to each index of a symmetric boolean matrix."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] >= 0:
            continue
        root[start], front = start, np.array([start])
        while len(front):
            front = np.flatnonzero(linked[front].any(0) & (root < 0))
            root[front] = start
    return root


def _compare(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among the classes of one block of a bucket.

    ``side`` 0 and 1 are the two halves of an off-diagonal block; a diagonal
    block has side 0 only. A pair is counted in the smallest bucket both share.
    """
    block = block.drop_duplicates(["set_id", "side"])
    ids = block["set_id"].to_numpy()
    copies = block["copies"].to_numpy()
    sets = block["shingles"].tolist()
    lower = [np.asarray([b for b in x if b < block["bucket"].iat[0]], np.int64) for x in block["buckets"]]
    side = block["side"].to_numpy()
    a = np.flatnonzero(side == 0)
    diagonal = block["row"].iat[0] == block["col"].iat[0]
    b = a if diagonal else np.flatnonzero(side == 1)
    none = pd.DataFrame({"set_id": ids[:0], "links": copies[:0], "other": ids[:0]})
    if not len(a) or not len(b):
        return none
    sizes = np.array([len(x) for x in sets], np.float32)
    common = _overlaps([sets[i] for i in a], [sets[i] for i in b])
    # A hair of tolerance, as 0.8 has no exact binary form.
    near = common >= np.float32(threshold - 1e-6) * (sizes[a][:, None] + sizes[b][None, :] - common)
    if diagonal:
        np.fill_diagonal(near, False)
    if not near.any():
        return none
    first = near & (_overlaps([lower[i] for i in a], [lower[i] for i in b]) == 0)
    links = np.zeros(len(ids), np.int64)
    links[a] += first @ copies[b]
    if not diagonal:
        links[b] += first.T @ copies[a]
    linked = np.zeros((len(ids), len(ids)), bool)
    linked[np.ix_(a, b)] = near
    root = _roots(linked | linked.T)
    keep = linked.any(0) | linked.any(1)
    return pd.DataFrame({"set_id": ids[keep], "links": links[keep], "other": ids[root[keep]]})


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9995,
) -> DataFrame:
    """(doc_id, class_id, links) for every row of ``docs``.

    ``links`` is the number of other rows whose set of word n-grams has a Jaccard
    similarity of at least ``threshold``; ``class_id`` is the smallest doc_id
    that the row reaches over links, its own if it has none. A pair at the
    threshold is found with probability ``recall``, closer pairs almost surely.

    Case and punctuation do not count. A text of fewer than n words is one
    n-gram. Null texts and texts without words have no links and keep their own
    id. Repeated rows are copies of each other. Rows with a null id take part and
    are returned with a null doc_id. N-grams and sets are told apart by 64-bit hashes.
    """
    bands, rows = band_plan(threshold, recall)
    signed = materialize(signatures(docs, id_col, text, n, bands, rows), "signatures")
    filled = signed.where(F.col("set_id").isNotNull())
    classes = materialize(
        filled.groupBy("set_id").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("bands").alias("bands"), F.min("ngrams").alias("ngrams"),
            F.min(F.struct("doc_id", "text_hash")).alias("source"),
        ),
        "classes",
    )

    banded = classes.select("set_id", F.posexplode("bands").alias("band", "hash")).select("set_id", F.xxhash64("band", "hash").alias("bucket"))
    held = banded.groupBy("bucket").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("content")).where("members > 1")
    # Close texts share most of their bands: of the buckets with equal members one is enough.
    buckets = materialize(held.groupBy("members", "content").agg(F.min("bucket").alias("bucket")).select("bucket", "members"), "buckets")
    members = materialize(
        banded.join(buckets, "bucket")
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("bucket", "members")).alias("found"))
        .join(classes.select("set_id", "copies", "ngrams", "source"), "set_id"),
        "members",
    )

    sources = materialize(members.select("set_id", "source.doc_id", "source.text_hash"), "sources")
    row_hash = F.xxhash64("doc_id", "text_hash")
    texts = likely_rows(_hashed(docs, id_col, text), row_hash, sources, row_hash)
    same_row = texts["doc_id"].eqNullSafe(sources["doc_id"]) & (texts["text_hash"] == sources["text_hash"])
    sets = texts.join(sources, same_row).groupBy("set_id").agg(F.first("text").alias("text")).join(members, "set_id")
    parts = F.ceil(F.col("at.members") / BLOCK).cast("int")
    placed = (
        sets.withColumn("buckets", F.col("found.bucket"))
        .withColumn("at", F.explode("found"))
        .withColumn("part", F.pmod(F.xxhash64("set_id", F.lit("part")), parts).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "set_id", "copies", "buckets", "text", F.col("at.bucket").alias("bucket"),
            F.least("part", "with").alias("row"), F.greatest("part", "with").alias("col"),
            (F.col("part") > F.col("with")).cast("int").alias("side"),
        )
    )
    # A class is copied into every block of its part of a bucket, so the copies set the number of groups.
    blocks = F.ceil(F.col("members") / BLOCK)
    copied = members.select("ngrams", F.explode("found.members").alias("members")).agg(F.sum(blocks), F.sum(blocks * F.col("ngrams"))).first()
    groups = int(max((copied[0] or 0) // _ROWS_PER_TASK_GROUP, (copied[1] or 0) // _NGRAMS_PER_TASK_GROUP)) + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows["shingles"] = [_shingles(tokens, n) for tokens in text_tokens(rows.pop("text").tolist())]
        found = [_compare(block, threshold) for _, block in rows.groupby(["bucket", "row", "col"], sort=False)]
        return pd.concat(found, ignore_index=True)

    compared = materialize(
        placed.withColumn("task", F.pmod(F.xxhash64("bucket", "row", "col"), F.lit(groups)))
        .groupBy("task")
        .applyInPandas(compare, "set_id long, links long, other long"),
        "links",
    )
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    joined = connected_components(compared.select(F.col("set_id").alias("a"), F.col("other").alias("b")))
    grouped = joined.join(classes.select(F.col("set_id").alias("node"), "first_id"), "node")
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("class_id"))
    linked = grouped.join(lowest, "component").select(F.col("node").alias("set_id"), "class_id").join(links, "set_id", "left")
    result = (
        classes.select("set_id", "first_id", "copies")
        .join(linked, "set_id", "left")
        .select("set_id", F.coalesce("class_id", "first_id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    )
    return signed.select("doc_id", "set_id").join(result, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0).cast("long")).alias("links")
    )
