"""Sum-of-squares packing of tokenised documents into fixed-length sequences.

Documents are tokenised once, where they are read; only the lengths of their
pieces are shuffled. Each task packs a share of the pieces, longest first, and
puts every piece where the squared counts of open sequences per remaining gap
add up to the least. That keeps the gaps varied, so later pieces find one that fits.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.sources.tables import materialize

END_OF_DOCUMENT = 0
_PIECES_PER_TASK = 100_000
#: How byte-level BPE vocabularies of this kind split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: tiktoken backtracks over white space and fails on a run of a million characters.
_LONGEST_GAP = 500_000


@lru_cache
def _tokenizer(json_file: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(json_file)
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache
def encoder(rank_file: str) -> Callable[[str], list[int]]:
    """The encoder of a byte-level BPE rank file; strings of special tokens are
    ordinary text. It is built once per Python worker.

    Texts with very long runs of white space are encoded by the same vocabulary's
    ``.json`` file beside ``rank_file``, which gives the same ids more slowly.
    """
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) > _LONGEST_GAP and any(gap.end() - gap.start() > _LONGEST_GAP for gap in re.finditer(r"\s+", text)):
            return _tokenizer(os.path.splitext(rank_file)[0] + ".json").encode(text, add_special_tokens=False).ids
        return fast(text)

    return encode


def token_pieces(docs: DataFrame, rank_file: str, capacity: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for every piece of every document.

    A document longer than ``capacity`` tokens is cut into full pieces, its first
    piece takes what is left over. Null text is empty: just the closing id 0.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(rank_file)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                while start < len(ids):
                    rows.append(row)
                    pieces.append(-(-start // capacity))
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end]))
                    start, end = end, end + capacity
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())] + [pa.array(x, pa.int64()) for x in (starts, lengths, sums)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, given from the longest to the shortest."""
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_at = np.zeros(capacity + 1, np.int64)  # open sequences per gap
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for k, length in enumerate(lengths):
        fits = np.flatnonzero(open_at[length:capacity])
        if len(fits):
            # Moving a sequence from gap g to g - length changes the sum of squares by
            # 2 * (count[g - length] - count[g] + 1); a full sequence counts nowhere.
            change = open_at[fits] + 1 - open_at[fits + length]
            if fits[0] == 0:
                change[0] = -open_at[length]
            left = int(fits[change.argmin()])
            gap = left + length
            sequence = by_gap[gap].pop()
            open_at[gap] -= 1
        else:
            sequence, gap, left = made, capacity, capacity - length
            made += 1
        if left:
            open_at[left] += 1
            by_gap[left].append(sequence)
        sequences[k], offsets[k] = sequence, capacity - gap
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (with a column ``length`` of 1 to ``capacity``) plus the
    ``sequence_id`` and the ``offset`` of each piece.

    Every task packs about 100,000 pieces, dealt by hash, and leaves a few
    sequences unfilled. Ties and repeated rows are pieces of their own; a table
    without rows gives none. Columns of the added names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tasks = pieces.count() // _PIECES_PER_TASK + 1
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("length", ascending=False, kind="stable")
        sequences, offsets = place(group["length"].to_numpy(), capacity)
        task = group.pop("_task").iat[0]
        return group.assign(sequence_id=sequences * tasks + task, offset=offsets)

    dealt = pieces.withColumn("_task", F.pmod(F.xxhash64(*pieces.columns), F.lit(tasks)))
    return dealt.groupBy("_task").applyInPandas(fill, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """Tokenise ``docs`` (``id_col``, text) and pack them: one row per piece."""
    return pack(materialize(token_pieces(docs, rank_file, capacity, id_col), "pieces"), capacity)
