"""Column-level building blocks. Each function takes and returns Columns."""

from lakewarden.functions.paths import (
    file_extension,
    lake_root,
    normalize_slashes,
    parent_folder,
    partition_keys,
    path_segments_after,
)
from lakewarden.functions.formatting import (
    friendly_size,
    pct_half_up,
    seconds_between,
    days_between,
    ts_lit,
)
from lakewarden.functions.schema import fingerprint_of_names, json_string_or_null
from lakewarden.functions.isotime import parse_iso_utc

__all__ = [
    "file_extension",
    "lake_root",
    "normalize_slashes",
    "parent_folder",
    "partition_keys",
    "path_segments_after",
    "friendly_size",
    "pct_half_up",
    "seconds_between",
    "days_between",
    "ts_lit",
    "fingerprint_of_names",
    "json_string_or_null",
    "parse_iso_utc",
]
