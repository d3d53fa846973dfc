"""Strict ISO 8601 parsing to UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, an optional fraction of 1 to 6 digits, then an optional
# 'Z' or +HH:MM / -HH:MM offset.
ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\z"


def parse_iso_utc(text: Column) -> Column:
    """Parse ISO 8601 text to a zoneless UTC ``timestamp_ntz``.

    Text without an offset is taken as UTC. Anything that does not match the
    shape exactly (blank text, a bare year, a space instead of ``T``) or names an
    impossible date gives NULL.
    """
    ok = text.rlike(ISO_PATTERN)
    local = F.regexp_extract(text, ISO_PATTERN, 1)
    zone = F.regexp_extract(text, ISO_PATTERN, 3)
    wall_ntz = F.when(ok, local.try_cast("timestamp_ntz"))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = F.when(
        (zone == "") | (zone == "Z"), F.lit(0)
    ).otherwise(sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")))
    return F.when(ok, F.timestamp_add("MINUTE", -offset_min, wall_ntz))
