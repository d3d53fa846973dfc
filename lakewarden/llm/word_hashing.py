"""64-bit hashes of the words and n-grams of many texts at once.

Texts are lower-cased, encoded as UTF-8 and hashed in numpy, so no Python code
runs per word. A word is a run of letters, digits and non-ASCII characters;
with ``marks=True`` runs of other printable characters count as tokens too. The
same word has the same hash on every machine and in every session.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)

_CLASSES = np.zeros(256, np.uint8)
_CLASSES[33:127] = 2
_CLASSES[128:] = 1
for _first, _last in (b"09", b"az", b"AZ"):
    _CLASSES[_first : _last + 1] = 1

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < length:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def _hash_slice(data: np.ndarray, marks: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the tokens in ``data``."""
    kind = _CLASSES[data]
    if not marks:
        kind = kind & 1
    change = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    starts = np.concatenate(([0], change))
    powers, inverse = _power_tables(len(data))
    weighted = data * powers[: len(data)]
    hashes = np.add.reduceat(weighted, starts) * inverse[starts]
    token = kind[starts] > 0
    return mix(hashes[token]), starts[token]


def hash_tokens(data: bytes, marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (uint64) and byte offsets of the tokens of UTF-8 ``data``, in order.

    Long data is hashed in slices that end at white space, so memory follows
    the slice and not the text.
    """
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + _BLOCK_BYTES
        if end < len(data):
            cut = max(data.rfind(b" ", at, end), data.rfind(b"\n", at, end))
            if cut <= at:
                cut = data.find(b" ", end)
            end = cut + 1 if cut > 0 else len(data)
        found, where = _hash_slice(np.frombuffer(data[at:end], np.uint8), marks)
        hashes.append(found)
        starts.append(where + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def text_tokens(texts: list[str | None], marks: bool = False) -> Iterator[np.ndarray]:
    """The token hashes of each text in turn; null counts as empty.

    Short texts are joined and hashed together.
    """
    block: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        hashes, starts = hash_tokens(b"\n".join(block), marks)
        ends = np.cumsum([len(text) + 1 for text in block])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))

    for text in texts:
        data = (text or "").lower().encode("utf-8", "replace")
        block.append(data)
        size += len(data)
        if size >= _BLOCK_BYTES:
            yield from flush()
            block, size = [], 0
    if block:
        yield from flush()


def ngrams(tokens: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` tokens; fewer tokens give one run of them all."""
    n = min(n, len(tokens))
    if n == 0:
        return tokens
    runs = np.zeros(len(tokens) - n + 1, np.uint64)
    for k in range(n):
        runs = runs * np.uint64(_BASE) + tokens[k : len(tokens) - n + 1 + k]
    return mix(runs)
