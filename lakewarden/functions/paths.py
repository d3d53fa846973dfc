"""Path expressions over listing text.

Lake paths are plain strings such as ``lake://host/Files/raw/erp/a.csv``. A few
listings write them with backslashes; every helper that matches folders reads a
backslash as ``/`` while the path itself is kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lake root of a path is its text up to and including the first "/Files/".
ROOT_MARKER = "/Files/"


def normalize_slashes(path: Column) -> Column:
    """``path`` with every backslash turned into a forward slash."""
    return F.translate(path, "\\", "/")


def lake_root(path: Column) -> Column:
    """Root of the lake a path belongs to: its normalised text up to and
    including the first ``/Files/``; empty when there is none."""
    norm = normalize_slashes(path)
    pos = F.instr(norm, ROOT_MARKER)
    return F.when(pos > 0, F.substring(norm, F.lit(1), pos + len(ROOT_MARKER) - 1)).otherwise(F.lit(""))


def file_extension(file_name: Column) -> Column:
    """Lower-cased text from the last ``.`` of the name to its end, or ``''``.

    ``a.CSV`` -> ``.csv``, ``a.csv.gz`` -> ``.gz``, ``README`` -> ``''``,
    ``.env`` -> ``.env``, ``x.`` -> ``.``. White space is kept.
    """
    return F.when(
        F.instr(file_name, ".") > 0,
        F.lower(F.concat(F.lit("."), F.substring_index(file_name, ".", -1))),
    ).otherwise(F.lit(""))


def _cut_last_segment(norm: Column) -> Column:
    last = F.substring_index(norm, "/", -1)
    return F.when(
        F.instr(norm, "/") > 0,
        F.substring(norm, F.lit(1), F.length(norm) - F.length(last) - 1),
    ).otherwise(F.lit(""))


def parent_folder(path: Column) -> Column:
    """The normalised path cut before its last ``/``; ``''`` without a slash."""
    return _cut_last_segment(normalize_slashes(path))


def partition_keys(path: Column) -> Column:
    """Keys of ``key=value`` folder segments of a file path, in path order.

    The file name (last segment) is not a folder and is ignored. Both key and
    value must be non-empty. Returns NULL when there are none.
    """
    folders = F.split(parent_folder(path), "/")

    def is_pair(s: Column) -> Column:
        return (F.instr(s, "=") > 1) & (F.length(s) > F.instr(s, "="))

    keys = F.transform(F.filter(folders, is_pair), lambda s: F.substring_index(s, "=", 1))
    return F.when(F.size(keys) > 0, keys)


def path_segments_after(path: Column, prefix: Column) -> Column:
    """Folder segments of a normalised path below ``prefix`` (file name dropped).

    Returns NULL when the normalised path does not start with ``prefix``.
    """
    norm = normalize_slashes(path)
    rest = F.substring(norm, F.length(prefix) + 1, 1 << 30)
    folders = _cut_last_segment(rest)
    return F.when(
        norm.startswith(prefix),
        F.when(folders == "", F.array().cast("array<string>")).otherwise(F.split(folders, "/")),
    )
