"""Credentials in texts, those made of several parts included.

Some secrets are plain by themselves: an assignment to a name like "password", an
access key with its prefix, a long hexadecimal number. Others look like ordinary text until
their parts meet: an account name, an unlabelled key and the address they are for.
Such weak parts are joined as intervals within one block of text and are reported
only where an identifier and a secret lie close together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: All kinds of spans, in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_IDENTIFIER = re.compile(r"""\b(?:user(?:[_-]?name)?|login|account|client[_-]?id|(?:access[_-]?)?key[_-]?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.I | re.A)
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|\b(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[\w.:/-]{4,}""", re.I | re.A)
_BREAK = re.compile(r"\n[^\S\n]*\n")
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@dataclass
class Intervals:
    """Spans of one kind in the order of their starts, with the block each begins in."""

    start: np.ndarray
    end: np.ndarray
    block: np.ndarray

    @classmethod
    def of(cls, spans: list[tuple[int, int]], breaks: np.ndarray) -> Intervals:
        both = np.array(sorted(spans), np.int64).reshape(-1, 2)
        return cls(both[:, 0], both[:, 1], np.searchsorted(breaks, both[:, 0], side="right"))

    def where(self, kept: np.ndarray) -> Intervals:
        return Intervals(self.start[kept], self.end[kept], self.block[kept])

    def near(self, others: Intervals, reach: int) -> np.ndarray:
        """Which spans have one of ``others`` in their block at most ``reach`` characters away.

        Spans of one kind do not overlap, so the next one on either side decides.
        """
        found = np.zeros(len(self.start), bool)
        if not len(others.start):
            return found
        after = np.searchsorted(others.start, self.start)
        for at, side in ((after, 1), (after - 1, -1)):
            inside = (at >= 0) & (at < len(others.start))
            k = np.clip(at, 0, len(others.start) - 1)
            gap = others.start[k] - self.end if side > 0 else self.start - others.end[k]
            found |= inside & (others.block[k] == self.block) & (gap <= reach)
        return found


def _places(pattern: re.Pattern, text: str) -> list[tuple[int, int]]:
    return [m.span() for m in pattern.finditer(text)]


def _apart(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` that overlap none of ``taken``."""
    if not spans or not taken:
        return spans
    starts, ends = np.array(sorted(taken), np.int64).T
    ends = np.maximum.accumulate(ends)
    own = np.array(spans, np.int64)
    before = np.searchsorted(starts, own[:, 1]) - 1
    free = (before < 0) | (ends[np.maximum(before, 0)] <= own[:, 0])
    return [span for span, ok in zip(spans, free) if ok]


def _mixed(key: str) -> bool:
    """Whether a run of characters looks random: both cases, digits and little repetition."""
    return any(c.isdigit() for c in key) and key != key.lower() and key != key.upper() and 2 * len(set(key)) >= min(len(key), 32)


def scan_text(text: str, reach: int) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every span in ``text``, in order."""
    found = {
        "assign": [m.span() for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6],
        "access": _places(_ACCESS, text),
        "hex": _places(_HEX, text),
    }
    strong = [span for spans in found.values() for span in spans]
    names = _apart(_places(_IDENTIFIER, text), strong)
    if names or found["access"]:
        breaks = np.array([m.end() for m in _BREAK.finditer(text)], np.int64)
        places = _apart(_places(_ENDPOINT, text), strong + names)
        keys = [(a, b) for a, b in _apart(_places(_SECRET, text), strong + names + places) if _mixed(text[a:b])]
        names, keys, places = (Intervals.of(spans, breaks) for spans in (names, keys, places))
        known_names = Intervals.of(found["access"], breaks)
        known_keys = [Intervals.of(found[kind], breaks) for kind in ("assign", "hex")]
        keys = keys.where(keys.near(names, reach) | keys.near(known_names, reach))
        names = names.where(np.any([names.near(k, reach) for k in (keys, *known_keys)], axis=0))
        # A whole credential is a linked identifier or access key with its secret; its address is of interest then.
        whole = [names, known_names.where(np.any([known_names.near(k, reach) for k in (keys, *known_keys)], axis=0))]
        places = places.where(np.any([places.near(w, reach) for w in whole], axis=0))
        for kind, spans in (("identifier", names), ("secret", keys), ("endpoint", places)):
            found[kind] = list(zip(spans.start.tolist(), spans.end.tolist()))
    return sorted((a, KINDS.index(kind), b) for kind, spans in found.items() for a, b in spans)


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``: spans are structs (kind, start, end)
    in code points, end exclusive, by start and then in the order of KINDS.

    The kinds ``assign``, ``access`` and ``hex`` are reported wherever they occur. The
    others, ``identifier``, ``secret`` and ``endpoint``, are weak: an identifier and a secret
    count when they lie within ``reach`` characters of each other in one block of text,
    without a blank line between them, where spans of the first three kinds can be the
    other part; an endpoint counts near such a pair. Null and empty texts have no spans.
    Repeated rows and rows with null ids are each returned.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in scan_text(value or "", reach)]
                for value in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def span_list(spans: Column) -> Column:
    """``spans`` as one text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
