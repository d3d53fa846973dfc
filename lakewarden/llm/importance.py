"""Importance resampling: keep the documents that read like a target corpus.

Two generative models count hashed token uni- and bigrams, one over target
texts and one over all raw texts. A document's log weight is the summed log
ratio of the two models, and Gumbel noise turns the largest weights into a
sample without replacement. The noise is derived from the document's id and
text, so a repeated run draws the same sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.word_hashing import ngrams, text_tokens
from lakewarden.operators.keys import dense_ids
from lakewarden.sources.tables import materialize

BUCKETS = 1 << 14
_REPEAT = np.uint64(1)


def _buckets(tokens: np.ndarray) -> np.ndarray:
    """Bucket of every uni- and bigram. A token that repeats the one before it
    counts as one shared repeat mark, so stuttering text stands out."""
    marked = tokens.copy()
    marked[1:][tokens[1:] == tokens[:-1]] = _REPEAT
    grams = np.concatenate((marked, ngrams(marked, 2)))
    return (grams & np.uint64(BUCKETS - 1)).astype(np.int64)


def ngram_counts(docs: DataFrame, text: str, is_target: Column) -> DataFrame:
    """(bucket, raw, target): n-gram counts over all texts and over target texts.

    Each task returns one row per bucket at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            flags = batch.column(1).to_pylist()
            for tokens, wanted in zip(text_tokens(batch.column(0).to_pylist(), marks=True), flags):
                found = np.bincount(_buckets(tokens), minlength=BUCKETS)
                raw += found
                if wanted:
                    target += found
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["bucket", "raw", "target"])

    rows = docs.select(F.col(text).alias("text"), F.coalesce(is_target, F.lit(False)).alias("wanted"))
    parts = rows.mapInArrow(count, "bucket long, raw long, target long")
    return parts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log of target over raw probability per bucket, with add-one smoothing;
    all zero when there is no target text."""
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in counts.collect():  # one row per bucket
        raw[row["bucket"]], target[row["bucket"]] = row["raw"], row["target"]
    if not target.any():
        return np.zeros(BUCKETS)
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Summed log ratio of a text's n-grams; 0 for null and empty text."""

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([ratios[_buckets(tokens)].sum() for tokens in text_tokens(texts.tolist(), marks=True)], dtype="float64")

    return weigh(text)


def gumbel_noise(*identity: Column) -> Column:
    """Standard Gumbel noise that depends only on ``identity``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), *identity), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def resample(
    docs: DataFrame,
    target_ids: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    target_floor: float = 0.001,
    slack: float = 5.0,
) -> DataFrame:
    """The rows of ``docs`` that Gumbel top-k draws by importance weight, with
    ``log_weight`` and ``sample_key`` added (columns of those names are replaced).

    ``target_ids`` holds the ids (column ``id_col``) of a bounded sample of
    target documents and is broadcast. The target model learns from three quarters
    of them. The rest show how unseen target text weighs: k is the number of
    documents that weigh at least their ``target_floor`` quantile less ``slack``,
    which is room for the noise.

    Null and empty texts weigh 0. Rows with equal id and text share their noise
    and stay or go together, as do ties at the k-th place. Without target
    documents every row stays.
    """
    source = docs.drop("log_weight", "sample_key")
    targets = F.broadcast(target_ids.select(F.col(id_col).alias("_target")).distinct())
    flagged = source.select(id_col, text).join(targets, F.col(id_col) == F.col("_target"), "left")
    is_target = F.col("_target").isNotNull()
    held_out = is_target & (F.pmod(F.xxhash64(F.lit("held out"), "_target"), F.lit(4)) == 0)
    ratios = log_ratios(ngram_counts(flagged, text, is_target & ~held_out))

    keyed = lambda rows: rows.withColumn("log_weight", log_weight(F.col(text), ratios)).withColumn(
        "sample_key", F.col("log_weight") + gumbel_noise(F.col(id_col), F.col(text))
    )
    scores = materialize(keyed(flagged).select("log_weight", "sample_key", held_out.alias("unseen"), is_target.alias("target")), "weights")
    floor = lambda which: scores.where(which).agg(F.percentile_approx("log_weight", target_floor, 10_000)).first()[0]
    lightest = floor("unseen")
    if lightest is None:
        lightest = floor("target")
    if lightest is None:
        return keyed(source)
    size = scores.where(F.col("log_weight") >= lightest - slack).count()
    last = dense_ids(scores.select("sample_key"), [F.col("sample_key").desc()], id_col="place").where(F.col("place") == size).first()
    return keyed(source).where(F.col("sample_key") >= last["sample_key"])
