"""Packing, sharding, benchmark passages, URL rules and revisits, on made-up rows."""

import os
import random
import zlib
from datetime import datetime

import numpy as np
from tokenizers import Tokenizer

from lakewarden.llm.decontamination import closest_passage, find_items
from lakewarden.llm.packing import pack_documents, place
from lakewarden.llm.revisits import resolve_revisits
from lakewarden.llm.sharding import shard_documents
from lakewarden.llm.url_rules import Rule, judge_urls


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_bit_parallel_distance_equals_brute_force():
    rng = random.Random(5)
    for _ in range(150):
        item = [rng.choice("abcd") for _ in range(rng.randrange(1, 8))]
        text = [rng.choice("abcd") for _ in range(rng.randrange(0, 12))]
        distance, start, end = closest_passage(item, text)
        assert distance == edits(item, text[start:end]) == min(edits(item, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1))


def test_benchmark_items_are_found_with_a_few_words_changed(spark):
    item = "what is the tallest mountain on the northern shore of this lake"
    words = item.split()
    changed = " ".join(words[:3] + ["highest"] + words[4:8] + words[9:])
    docs = [(1, f"Intro text. {item.upper()}! More."), (2, f"a b {changed} c"), (3, " ".join(words[::-1])), (4, None), (5, ""), (6, "x " * 200_000 + item)]
    frame = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(10, item), (11, "what is"), (12, None), (13, "")], "item_id long, text string")
    for block in (20_000, 1):
        found = {(r["doc_id"], r["item_id"], r["distance"], r["start_word"]) for r in find_items(frame, bench, block_items=block).collect()}
        assert found == {(1, 10, 0, 2), (2, 10, 2, 2), (6, 10, 0, 200_000)}
    assert find_items(frame.limit(0), bench).count() == find_items(frame, bench.limit(0)).count() == 0


def test_short_items_and_items_without_spaces_are_found(spark):
    docs = [(1, "你好。这座湖的北岸最高的山叫什么名字？再见"), (2, "这座湖的北岸最大的山叫什么名字"), (3, "So, what IS it? What is"), (4, "whatis 湖的南岸")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(10, "这座湖的北岸最高的山叫什么名字"), (11, "what is"), (12, "湖的北岸"), (13, "?")], "item_id long, text string")
    found = {tuple(r) for r in find_items(frame, bench, short_items=True).collect()}
    long = {(1, 10, 0, 2, 17), (2, 10, 1, 0, 15)}
    assert found == {(*r, False) for r in long} | {(1, 12, 0, 4, 8, True), (2, 12, 0, 2, 6, True), (3, 11, 0, 1, 3, True)}
    assert {tuple(r) for r in find_items(frame, bench).collect()} == long


def test_packing_is_an_exact_round_trip(spark):
    rng = random.Random(6)
    texts = [None, "", "a  b", " \n x", "It's <|endoftext|> é\n\n"] + [" ".join(rng.choice(["the", "Wörter", "x1", "a."]) for _ in range(rng.randrange(400))) for _ in range(60)]
    texts += ["a" + " " * 1_100_000 + "<|endoftext|> b", "\n" * 1_100_000]
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    frame = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, offset int")
    rows = pack_documents(frame, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=128).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"], r["ids_crc32"]) == (k, at, zlib.crc32(ids[at : at + r["length"]]))
            assert k == 0 or r["length"] == 128
            at += r["length"]
        assert at == len(ids)
    for held in sequences.values():
        ends = [0]
        for offset, length in sorted(held):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 128
    assert pack_documents(frame.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_packing_leaves_little_room():
    lengths = np.sort(np.random.default_rng(7).integers(1, 2049, 5000))[::-1]
    sequences, _ = place(lengths, 2048)
    assert sequences.max() + 1 <= 1.02 * lengths.sum() / 2048


def test_shards_have_nearly_equal_bytes_and_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr("lakewarden.llm.sharding.SUBDIVISION_ROWS", 50)
    rng = random.Random(8)
    texts = ["copy of one text"] * 700 + [None, "", ""] + ["é" * rng.randrange(60) + str(k) for k in range(1300)]
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, shard string")
    rows = shard_documents(frame, shards=6).collect()
    assert len(rows) == len(texts) + 1
    sizes, slots = [0] * 6, [[] for _ in range(6)]
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert shard_documents(frame.limit(0)).count() == 0


def test_equal_texts_share_a_shard_in_subdivided_ranges(spark, monkeypatch):
    monkeypatch.setattr("lakewarden.llm.sharding.SUBDIVISION_ROWS", 20)
    # Three thousand texts of four copies each, and one with a third of all rows.
    texts = [f"text {i % 3000}" for i in range(12_000)] + ["copied"] * 6000
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_documents(frame, shards=6).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(18_000))
    shards, sizes, slots = {}, [0] * 6, [[] for _ in range(6)]
    for r in rows:
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(len(found) == 1 for text, found in shards.items() if text != "copied")
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 6
    assert all(sorted(found) == list(range(len(found))) for found in slots)


def test_urls_follow_the_list_and_then_mined_rules(spark):
    urls = [f"http://a{k}.shop.net/es/{k}" for k in range(30)] + [f"http://b{k}.org/es/{k}" for k in range(3)]
    urls += ["HTTP://WWW.Shop.NET/fr/1?x", "https://news.com/", "news.com", None, "http://shop.network/es/", "http://c.org?q=1#f", "http://b1.org/es/7", "http://b1.org/es/7"]
    rules = [Rule("block", "net", "/es/"), Rule("allow", "com", "/"), Rule("block", "shop.net", "/fr/")]
    frame = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(frame, rules).collect()}
    assert len(found) == len(urls)
    assert found[0] == ("a0.shop.net", "/es/0", "net/es/", "block")
    assert found[30] == ("b0.org", "/es/0", None, "block")  # every listed /es/ page is blocked
    assert found[33] == ("www.shop.net", "/fr/1", "shop.net/fr/", "block")
    assert found[34] == ("news.com", "/", "com/", "allow")
    assert found[35] == found[36] == ("", "", None, "allow")
    assert found[38] == ("c.org", "", None, "allow")
    assert judge_urls(frame.limit(0), rules).count() == 0


def test_revisits_refer_to_the_latest_earlier_response(spark):
    day = lambda n: datetime(2024, 1, n)
    url = "http://Example.com:80/a?b=2&a=1"
    rows = [
        (1, url, day(1), False, {"ETag": '"x"', "Content-Type": "text/html", "Date": "1"}),
        (2, "https://example.com/a?a=1&b=2#top", day(2), True, {"etag": 'W/"x"', "date": "2", "content-type": "none"}),
        (3, url, day(3), False, {"ETag": '"y"'}),
        (4, url, day(4), True, {"ETag": '"x"'}),
        (5, url, day(5), True, {}),
        (5, url, day(5), True, {}),
        (6, "http://other.org", day(6), True, None),
        (7, None, day(6), True, None),
        (8, url, None, False, None),
        (9, url, day(3), True, {"ETag": '"y"'}),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "record_id long, url string, fetched_at timestamp, is_revisit boolean, headers map<string,string>, outcome string")
    found = resolve_revisits(frame).collect()
    assert len(found) == len(rows)
    by_id = {r["record_id"]: (r["response_id"], r["outcome"]) for r in found}
    assert by_id == {
        1: (1, "response"), 2: (1, "resolved"), 3: (3, "response"), 4: (None, "changed"), 5: (3, "unverified"),
        6: (None, "missing"), 7: (None, "missing"), 8: (8, "response"), 9: (3, "resolved"),
    }
    assert next(r["headers"] for r in found if r["record_id"] == 2) == {"etag": 'W/"x"', "content-type": "text/html", "date": "2"}
    assert resolve_revisits(frame.limit(0)).count() == 0
