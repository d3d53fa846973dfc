"""Revisits, URL rules, importance weights and the language model against plain
versions of themselves, on random rows made up for the tests."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from lakewarden.llm.importance import BUCKETS as TEXT_BUCKETS
from lakewarden.llm.importance import _buckets, gumbel_noise, resample
from lakewarden.llm.language_id import BUCKETS, Model, fit_ftrl, gram_counts
from lakewarden.llm.revisits import resolve_revisits
from lakewarden.llm.url_rules import Rule, judge_urls
from lakewarden.llm.word_hashing import text_tokens


def test_revisits_of_a_page_that_most_captures_share(spark):
    rng = random.Random(1)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        page = "hot" if rng.random() < 0.6 else rng.choice("abcdefgh")
        tag = rng.choice([None, "1", "1", "2"])
        rows.append((i, f"http://{page}.org/", start + timedelta(hours=rng.randrange(500)), rng.random() < 0.9, {} if tag is None else {"etag": tag}))

    want, latest = {}, {}
    for i, url, at, revisit, headers in sorted(rows, key=lambda r: (r[2], r[3], r[0])):
        if not revisit:
            latest[url] = (i, headers)
            want[i] = (i, "response")
        elif url not in latest:
            want[i] = (None, "missing")
        elif "etag" not in headers:
            want[i] = (latest[url][0], "unverified")
        elif headers["etag"] == latest[url][1].get("etag"):
            want[i] = (latest[url][0], "resolved")
        else:
            want[i] = (None, "changed")
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, is_revisit boolean, headers map<string,string>")
    assert {r["record_id"]: (r["response_id"], r["outcome"]) for r in resolve_revisits(frame).collect()} == want


def test_url_rules_equal_all_token_combinations(spark):
    rng = random.Random(2)
    urls = [f"http://{rng.choice('ab')}.{rng.choice(['com', 'net', 'org'])}/{rng.choice(['x', 'y', 'z'])}/{rng.choice(['p', 'q'])}" for _ in range(400)]
    rules = [Rule("allow", "com", "/"), Rule("block", "net", "/x/"), Rule("allow", "net", "/y/"), Rule("block", "a.com", "/z/")]

    def parts(url):
        host, *segments = url.removeprefix("http://").split("/")
        return host, "/" + "/".join(segments), frozenset([f"host:{x}" for x in host.split(".")] + [f"path:{x}" for x in segments])

    def listed(host, path):
        fits = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        return max(fits, key=lambda r: len(r.host + r.path)).verdict if fits else None

    examples = [(tokens, listed(host, path)) for host, path, tokens in map(parts, urls) if listed(host, path)]
    seen, agreed = Counter(), Counter()
    for tokens, verdict in examples:
        for size in range(1, len(tokens) + 1):
            for some in combinations(sorted(tokens), size):
                seen[some] += 1
                agreed[some, verdict] += 1
    mined = [(n / seen[some], len(some), n / len(examples), verdict, some) for (some, verdict), n in agreed.items() if n >= 0.05 * len(examples) and n / seen[some] >= 0.7]

    def plain(url):
        host, path, tokens = parts(url)
        if listed(host, path):
            return listed(host, path), None
        best = max((rule for rule in mined if tokens.issuperset(rule[4])), default=None)
        return (best[3], " ".join(best[4])) if best else ("allow", None)

    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["verdict"], r["mined_rule"]) for r in judge_urls(frame, rules, least_support=0.05, least_confidence=0.7).collect()}
    assert found == {i: plain(url) for i, url in enumerate(urls)}
    assert {None} < {rule for _, rule in found.values()}


def test_sample_equals_a_plain_top_k(spark):
    rng = random.Random(3)
    words = "the house and water with some people were going over there".split()
    texts = [" ".join(rng.choices(words[: 5 if i % 3 else 11], k=rng.randrange(60))) for i in range(300)]
    targets = [i for i in range(300) if i % 3 and i % 2]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(4)) == 0
    facts = {r["doc_id"]: r for r in frame.select("doc_id", held_out.alias("unseen"), gumbel_noise(F.col("doc_id"), F.col("text")).alias("noise")).collect()}

    grams = [Counter(_buckets(tokens).tolist()) for tokens in text_tokens(texts, marks=True)]
    raw, target = sum(grams, Counter()), sum((grams[i] for i in targets if not facts[i]["unseen"]), Counter())
    chance = lambda counts, gram: (counts[gram] + 1) / (counts.total() + TEXT_BUCKETS)
    weights = [sum(n * math.log(chance(target, gram) / chance(raw, gram)) for gram, n in found.items()) for found in grams]
    keys = [weight + facts[i]["noise"] for i, weight in enumerate(weights)]
    lightest = min(weights[i] for i in targets if facts[i]["unseen"])
    size = sum(weight >= lightest - 0.5 for weight in weights)
    want = sorted(range(300), key=lambda i: -keys[i])[:size]

    kept = resample(frame, spark.createDataFrame([(i,) for i in targets], "doc_id long"), slack=0.5).collect()
    assert 0 < size < 300 and sorted(r["doc_id"] for r in kept) == sorted(want)
    assert np.allclose([r["log_weight"] for r in kept], [weights[r["doc_id"]] for r in kept])


def test_character_grams_equal_plain_counts():
    text = "Das Haus, das WASSER"
    padded = f" {text.lower()} "
    plain = Counter(padded[at : at + n] for n in (1, 2, 3) for at in range(len(padded) - n + 1))
    assert sorted(gram_counts(text)[gram_counts(text) > 0]) == sorted(plain.values())


def test_language_weights_equal_a_coordinate_by_coordinate_fit():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc " if i % 2 else "bcd ", k=12)) for i in range(20)]
    labels = [i % 2 for i in range(20)]
    model = Model(["x", "y"], np.ones(BUCKETS))
    alpha, beta, l1, l2 = 0.5, 1.0, 0.05, 0.1
    z, n = Counter(), Counter()

    def weight(key):
        if abs(z[key]) <= l1:
            return 0.0
        return (math.copysign(l1, z[key]) - z[key]) / ((beta + math.sqrt(n[key])) / alpha + l2)

    for _ in range(2):
        for text, label in zip(texts, labels):
            entries = list(zip(*(part.tolist() for part in model.vector(text))))
            old = {(at, k): weight((at, k)) for at, _ in entries for k in (0, 1)}
            powers = [math.exp(sum(value * old[at, k] for at, value in entries)) for k in (0, 1)]
            for at, value in entries:
                for k in (0, 1):
                    slope = value * (powers[k] / sum(powers) - (k == label))
                    z[at, k] += slope - (math.sqrt(n[at, k] + slope**2) - math.sqrt(n[at, k])) / alpha * old[at, k]
                    n[at, k] += slope**2
    found = fit_ftrl(model, texts, labels, alpha, beta, l1, l2)
    want = np.zeros_like(found)
    for at, k in z:
        want[at, k] = weight((at, k))
    assert np.allclose(found, want) and 0 < np.count_nonzero(found) < len(z)
