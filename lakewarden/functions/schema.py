"""Schema fingerprints and JSON text pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint_of_names(names: Column) -> Column:
    """First 12 hex digits of SHA-256 over the lower-cased, code-point sorted,
    ``|``-joined column names. Order, case and types are ignored; repeats are
    kept, so a repeated name changes the fingerprint. No names give
    ``e3b0c44298fc`` (the hash of empty text)."""
    joined = F.array_join(F.array_sort(F.transform(names, F.lower)), "|")
    return F.substring(F.sha2(joined, 256), 1, 12)


def json_string_or_null(value: Column) -> Column:
    """The JSON encoding of a string value (quoted and escaped), or ``null``."""
    wrapped = F.to_json(F.array(value.cast("string")))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)
