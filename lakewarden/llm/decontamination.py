"""Find benchmark items in documents, even when a few of their words were changed.

An item of m words may differ from a passage in k = m * ``error_rate`` words. Cut
into k + 1 pieces, one piece at least must then appear unchanged (the pigeonhole
principle). All pieces are searched at once with an Aho-Corasick automaton, and
each hit is verified with Myers' bit-parallel edit distance over words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.sources.tables import materialize

MATCH_SCHEMA = "doc_id long, item_id long, distance int, start_word int, end_word int, short boolean"
_BREAKS = re.compile(r"[\W_]+")
#: Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


class Item(NamedTuple):
    item_id: int
    words: list[str]
    budget: int


def word_text(text: str | None) -> str:
    """The words of ``text`` in lower case, each with a space on either side.

    In scripts without spaces every character is a word.
    """
    plain = (text or "").lower()
    if not plain.isascii():
        plain = _UNSPACED.sub(r" \g<0> ", plain)
    return f" {_BREAKS.sub(' ', plain).strip()} "


def word_count(words: list[str]) -> float:
    """The length of a text in words; a character that is a word of its own counts half."""
    return len(words) - sum(bool(_UNSPACED.match(word)) for word in words) / 2


def pieces(words: list[str], budget: int) -> list[tuple[int, list[str]]]:
    """(offset, words) of ``budget + 1`` pieces of nearly equal length."""
    cuts = [len(words) * k // (budget + 1) for k in range(budget + 2)]
    return [(first, words[first:last]) for first, last in zip(cuts, cuts[1:])]


def _best_end(pattern: list[str], text: list[str], anchored: bool) -> tuple[int, int]:
    """Myers' algorithm: (distance, end) of the passage of ``text`` closest to ``pattern``.

    ``anchored`` passages begin with ``text``; others begin anywhere. Of equal
    distances the first end wins. Python's integers hold a pattern of any length.
    """
    where: dict[str, int] = {}
    for k, word in enumerate(pattern):
        where[word] = where.get(word, 0) | 1 << k
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    above, below, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match = where.get(word, 0)
        diagonal = (((match & above) + above) ^ above) | match | below
        right, left = below | ~(diagonal | above) & full, above & diagonal
        distance += bool(right & last) - bool(left & last)
        right = right << 1 | anchored
        above, below = (left << 1 | ~((match | below) | right)) & full, right & (match | below) & full
        best = min(best, (distance, end))
    return best


def closest_passage(item: list[str], text: list[str]) -> tuple[int, int, int]:
    """(distance, start, end) of the passage of ``text`` with the fewest word edits to ``item``."""
    distance, end = _best_end(item, text, False)
    _, length = _best_end(item[::-1], text[:end][::-1], True)
    return distance, end - length, end


class ItemSearch:
    """An automaton over the pieces of a block of items."""

    def __init__(self, items: list[Item]):
        import ahocorasick

        self._automaton = ahocorasick.Automaton()
        by_piece: dict[str, list[tuple[Item, int]]] = {}
        for item in items:
            for offset, words in pieces(item.words, item.budget):
                by_piece.setdefault(f" {' '.join(words)} ", []).append((item, offset))
        for piece, found in by_piece.items():
            self._automaton.add_word(piece, (len(piece), found))
        self._automaton.make_automaton()

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, distance, start_word, end_word) of the closest passage per item found in ``text``."""
        plain = word_text(text)
        best: dict[int, tuple[int, int, int]] = {}
        words: list[str] = []
        seen = set()
        counted, at_word = 0, 0
        for end, (length, found) in self._automaton.iter(plain):
            words = words or plain.split()
            start = end - length + 1
            # Spaces before a word are its number; hits may start a little before the last one.
            at_word += plain.count(" ", counted, start) if start >= counted else -plain.count(" ", start, counted)
            counted = start
            for item, offset in found:
                if not item.budget:  # its only piece is the whole item
                    best.setdefault(item.item_id, (0, at_word, at_word + len(item.words)))
                    continue
                origin = at_word - offset
                if (item.item_id, origin) in seen:
                    continue
                seen.add((item.item_id, origin))
                first = max(0, origin - item.budget)
                distance, start_word, end_word = closest_passage(item.words, words[first : origin + len(item.words) + item.budget])
                if distance <= item.budget:
                    match = (distance, first + start_word, first + end_word)
                    best[item.item_id] = min(best.get(item.item_id, match), match)
        return [(item_id, *match) for item_id, match in best.items()]


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    error_rate: float = 0.2,
    least_words: int = 5,
    block_items: int = 20_000,
    short_items: bool = False,
) -> DataFrame:
    """(doc_id, item_id, distance, start_word, end_word): every benchmark item that a
    document holds with at most ``error_rate`` of its words inserted, deleted or
    replaced, at its closest and then earliest passage.

    Case, punctuation and white space do not count. Items are searched in blocks
    of ``block_items``, so each automaton is bounded, whatever the benchmark's size.
    Null and empty items match nothing. Repeated rows of a document each report
    their matches. In scripts without spaces characters are counted as words.

    Items of fewer than ``least_words`` words, or twice as many such characters,
    are often ordinary wording and no reason to drop a document. They are left out
    unless ``short_items`` is set: then their exact copies are found too, and a
    column ``short`` tells them apart.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").alias("item")).where("item_id is not null and item is not null")
    blocks = items.count() // block_items + 1
    stored = materialize(items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))), "items") if blocks > 1 else items

    result = None
    for block in range(blocks):
        rows = stored.where(F.col("block") == block) if blocks > 1 else stored
        wanted = [(row["item_id"], word_text(row["item"]).split()) for row in rows.toLocalIterator()]
        long = [Item(i, words, int(len(words) * error_rate)) for i, words in wanted if word_count(words) >= least_words]
        short = [Item(i, words, 0) for i, words in wanted if short_items and words and word_count(words) < least_words]
        chosen = spark.sparkContext.broadcast([(False, long), (True, short)])

        def search(batches: Iterator[pa.RecordBatch], chosen=chosen) -> Iterator[pa.RecordBatch]:
            searches = [(is_short, ItemSearch(items)) for is_short, items in chosen.value if items]
            if not searches:
                return
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [
                    (doc, *match, is_short)
                    for doc, text in zip(ids, batch.column(1))
                    for is_short, found in searches
                    for match in found.matches(text.as_py())
                ]
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else ((),) * 6, types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "distance", "start_word", "end_word", "short"])

        part = texts.mapInArrow(search, MATCH_SCHEMA)
        result = part if result is None else result.unionByName(part)
    return result if short_items else result.drop("short")
