"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character 1- to 3-grams. Document
frequencies come from all training texts. The weights are learned on a bounded
sample per language by FTRL-Proximal with L1 and L2 penalties, one model per
share of the sample, and averaged. A temperature fitted on texts that no model
saw makes the scores calibrated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_TEXTS_PER_MODEL = 4000
_SLICE = 1 << 20
_TEMPERATURES = np.exp(np.linspace(np.log(0.05), np.log(5), 41))


def gram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed character n-grams of a lower-cased text."""
    text = (text or "").lower()
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), _SLICE):
        chars = np.frombuffer(f" {text[at : at + _SLICE]} ".encode("utf-32-le", "replace"), np.uint32)
        gram = np.zeros(len(chars), np.uint32)
        for n in range(1, 4):
            gram = gram[: len(chars) - n + 1] * np.uint32(0x9E3779B1) + chars[n - 1 :]
            mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            counts += np.bincount(mixed >> np.uint32(32 - 15), minlength=BUCKETS)
    return counts


@dataclass
class Model:
    """Weights per bucket and language, with the document frequencies behind them."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    temperature: float = 1.0

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and values of the text's TF-IDF vector, of length 1."""
        counts = gram_counts(text)
        where = np.flatnonzero(counts)
        values = np.log1p(counts[where]) * self.idf[where]
        return where, values / max(np.linalg.norm(values), 1e-12)

    def logits(self, text: str | None) -> np.ndarray:
        where, values = self.vector(text)
        return values @ self.weights[where] if len(where) else np.zeros(len(self.languages))


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max())
    return powers / powers.sum()


def fit_ftrl(
    model: Model, texts: list[str], labels: list[int], alpha: float = 1.0, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01, epochs: int = 2
) -> np.ndarray:
    """Weights after ``epochs`` passes of FTRL-Proximal over the texts."""
    z = np.zeros((BUCKETS, len(model.languages)))
    squares = np.zeros_like(z)
    solve = lambda z, n: np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)
    vectors = [model.vector(text) for text in texts]
    for _ in range(epochs):
        for (where, values), label in zip(vectors, labels):
            old, sums = z[where], squares[where]
            weights = solve(old, sums)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error[None, :]
            grown = sums + gradient**2
            z[where] = old + gradient - (np.sqrt(grown) - np.sqrt(sums)) / alpha * weights
            squares[where] = grown
    return solve(z, squares)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency per bucket over all rows of ``texts`` (column text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                found[:-1] += gram_counts(text.as_py()) > 0
                total += 1
        found[-1] = total
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["bucket", "texts"])

    totals = np.zeros(BUCKETS + 1)
    for row in texts.select("text").mapInArrow(count, "bucket long, texts long").groupBy("bucket").sum("texts").collect():
        totals[row[0]] = row[1]
    return np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1


def train(docs: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang", most_per_language: int = 5000) -> Model:
    """Fit a model to the rows of ``docs`` that have a text and a language.

    Weights and temperature are fitted on about ``most_per_language`` texts of
    each language, chosen by a hash of their ids; a fifth of them only sets the
    temperature. The document frequencies cover every row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}  # one row per language
    model = Model(sorted(sizes), inverse_frequencies(rows))
    if not sizes:
        return model
    pairs = [F.lit(x) for name, size in sizes.items() for x in (name, most_per_language / size)]
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(draw < F.create_map(*pairs)[F.col("lang")]).withColumn("unseen", F.pmod(F.xxhash64(F.lit("unseen"), "id"), F.lit(5)) == 0)
    models = sum(min(size, most_per_language) for size in sizes.values()) // _TEXTS_PER_MODEL + 1

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sample(frac=1, random_state=1)
        weights = fit_ftrl(model, part["text"].tolist(), [model.languages.index(x) for x in part["lang"]])
        bucket, language = np.nonzero(weights)
        return pd.DataFrame({"bucket": bucket, "language": language, "weight": weights[bucket, language]})

    dealt = sample.where("not unseen").withColumn("share", F.pmod(F.xxhash64(F.lit("share"), "id"), F.lit(models)))
    fitted = dealt.groupBy("share").applyInPandas(fit, "bucket long, language long, weight double")
    model.weights = np.zeros((BUCKETS, len(model.languages)))
    for row in fitted.groupBy("bucket", "language").agg(F.sum("weight").alias("weight")).collect():  # at most one row per weight
        model.weights[row["bucket"], row["language"]] = row["weight"] / models

    def losses(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(_TEMPERATURES))
        for part in parts:
            for text, language in zip(part["text"], part["lang"]):
                logits = model.logits(text)
                total -= [np.log(softmax(logits / t)[model.languages.index(language)] + 1e-12) for t in _TEMPERATURES]
        yield pd.DataFrame({"at": range(len(total)), "loss": total})

    found = sample.where("unseen").select("text", "lang").mapInPandas(losses, "at int, loss double").groupBy("at").sum("loss").collect()
    if any(row[1] for row in found):
        model.temperature = float(_TEMPERATURES[min(found, key=lambda row: row[1])[0]])
    return model


def predict(text: Column, model: Model) -> Column:
    """struct(lang_pred, score): the likeliest language of a text and its probability.

    Null text, text without a letter, and any text when no language was learned
    are ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        names, scores = [], []
        for text in texts:
            if not model.languages or not text or not _LETTER.search(text):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            chances = softmax(model.logits(text) / model.temperature)
            names.append(model.languages[chances.argmax()])
            scores.append(float(chances.max()))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return identify(text)
