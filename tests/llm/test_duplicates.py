"""Exact and near duplicates against brute force, on rows made up for the tests."""

import hashlib
import os
import random
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewarden.llm import ngram_join
from lakewarden.llm.components import connected_components
from lakewarden.llm.exact_dedup import duplicate_groups, share_buckets
from lakewarden.llm.ngram_join import band_plan, similar_documents
from lakewarden.llm.prefilter import likely_rows

SCHEMA = "doc_id long, text string, class_id string, found string, bands int"


def rows_of(texts):
    """Documents with extra columns whose names the operators use themselves."""
    return [(i, text, "x", None, i) for i, text in texts]


def shingles(text):
    words = (text or "").lower().replace(".", " ").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def near_copies():
    rng = random.Random(3)
    texts = [None, "", "...", "one two", "One TWO.", "one"]
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(30, 120))]
        for edits in (0, 0, 1, 2, 3, 5):
            copy = list(words)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = f"e{rng.randrange(1000)}"
            texts.append(" ".join(copy))
    texts.append("long " * 200_000 + "end")
    return list(enumerate(texts))


def test_similar_documents_equal_brute_force(spark):
    texts = near_copies()
    sets = {i: shingles(text) for i, text in texts}
    links = {i: 0 for i in sets}
    lowest = {i: i for i in sets}
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in sets:
        for i, j in pairs:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    found = similar_documents(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert {(r["doc_id"], r["class_id"], r["links"]) for r in found} == {(i, lowest[i], links[i]) for i in sets}


def test_a_group_larger_than_a_block_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr("lakewarden.llm.ngram_join.BLOCK", 4)
    words = [f"w{k}" for k in range(200)]
    texts = [(i, " ".join(words[:-1] + [f"end{i}"])) for i in range(19)]
    found = similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [(r["class_id"], r["links"]) for r in found] == [(0, 18)] * 19


def test_a_large_group_is_compared_in_small_shares(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("lakewarden.llm.ngram_join.BLOCK", 4)
    monkeypatch.setattr("lakewarden.llm.ngram_join._ROWS_PER_TASK_GROUP", 50)
    compare = ngram_join._compare

    def noted(block, threshold):
        (tmp_path / f"{block['task'].iat[0]}-{len(block)}-{uuid.uuid4()}").touch()
        return compare(block, threshold)

    monkeypatch.setattr("lakewarden.llm.ngram_join._compare", noted)
    words = [f"w{k}" for k in range(200)]
    texts = [(i, " ".join(words[:-1] + [f"end{i}"])) for i in range(80)]
    found = similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [(r["class_id"], r["links"]) for r in found] == [(0, 79)] * 80
    shares = Counter()
    for name in os.listdir(tmp_path):
        task, rows, _ = name.split("-", 2)
        shares[task] += int(rows)
    assert sum(shares.values()) >= 80 * 20 and max(shares.values()) <= 150


@pytest.mark.parametrize("similarity, least", [(0.8, 0.99), (0.85, 0.999), (0.95, 1.0)])
def test_banding_recall_by_similarity(similarity, least):
    """Share of made-up pairs of n-gram sets with at least one band in common."""
    rng, found, pairs = np.random.default_rng(7), 0, 400
    bands, rows = band_plan(0.8, 0.9995)
    for _ in range(pairs):
        values = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
        own = round(400 * (1 - similarity) / 2)
        a, b = values[own:], np.concatenate((values[:own], values[2 * own :]))
        found += (ngram_join._band_hashes(a, bands, rows) == ngram_join._band_hashes(b, bands, rows)).any()
    assert found >= least * pairs


def test_similar_documents_with_repeated_rows_null_ids_and_no_rows(spark):
    text = "a b c d e f g"
    frame = spark.createDataFrame([(7, text), (7, text), (None, text), (None, None)], "doc_id long, text string")
    found = sorted(((r["doc_id"], r["class_id"], r["links"]) for r in similar_documents(frame).collect()), key=str)
    assert found == sorted([(7, 7, 2), (7, 7, 2), (None, 7, 2), (None, None, 0)], key=str)
    assert similar_documents(frame.limit(0)).count() == 0


def test_band_plan_reaches_its_recall():
    bands, rows = band_plan(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 256


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(k, k + 1) for k in range(10, 40)]
    star = [(100, k) for k in range(101, 150)]
    frame = spark.createDataFrame(chain + star + [(5, 5), (11, 10)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(frame).collect()}
    assert found == {**{k: 10 for k in range(10, 41)}, **{k: 100 for k in range(100, 150)}}


def test_exact_duplicates_equal_brute_force(spark):
    texts = [(1, "Ab"), (2, "aB"), (3, "ÄB"), (4, "äb"), (5, None), (6, ""), (7, "ab "), (7, "ab "), (None, "solo")]
    groups = {}
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text or "")
    for i, text in texts:
        groups.setdefault(lower(text), []).append(i)
    want = []
    for i, text in texts:
        group = groups[lower(text)]
        keep = max((x for x in group if x is not None), default=None)
        want.append((i, keep, len(group), i == keep, hashlib.sha256(lower(text).encode()).hexdigest()))
    frame = spark.createDataFrame([(i, text, "k", 1) for i, text in texts], "doc_id long, text string, key string, group_size int")
    assert sorted(map(tuple, duplicate_groups(frame, capacity=2).collect()), key=str) == sorted(want, key=str)
    assert duplicate_groups(frame.limit(0)).count() == 0


def test_prefilter_keeps_every_wanted_row_and_few_others(spark):
    rows, wanted = spark.range(20_000), spark.range(0, 20_000, 100)
    found = {r["id"] for r in likely_rows(rows, F.xxhash64("id"), wanted, F.xxhash64("id")).collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 220


@pytest.mark.parametrize("capacity", [1, 10, 1000])
def test_buckets_split_only_when_overfull(capacity):
    cells = {0: 5, 1: 4, 9: 7, 15: 1}
    buckets = share_buckets(cells, 4, capacity)
    assert sorted(cell for first, width in buckets for cell in range(first, first + width)) == list(range(16))
    for first, width in buckets:
        held = sum(cells.get(cell, 0) for cell in range(first, first + width))
        assert first % width == 0 and (held <= capacity or width == 1)


def test_texts_with_one_key_are_told_apart_by_their_bytes(spark, monkeypatch):
    monkeypatch.setattr("lakewarden.llm.exact_dedup.F.xxhash64", lambda *columns: F.lit(7).cast("long"))
    found = duplicate_groups(spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], "doc_id long, text string"))
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in found.collect()) == [(1, 2, 2), (2, 2, 2), (3, 3, 1)]
