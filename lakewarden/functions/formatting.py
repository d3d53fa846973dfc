"""Number, size and time formatting done exactly in integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size units in steps of 1024, smallest first.
SIZE_UNITS = ["B", "KB", "MB", "GB", "TB", "PB"]


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """``a div b`` on longs: integral division, truncated toward zero."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def friendly_size(size_bytes: Column | str) -> Column:
    """Two decimals and a unit from B to PB, in steps of 1024.

    The unit is the first for which the scaled magnitude is below 1024 (PB takes
    whatever is left). The exact quotient is then rounded half to even to two
    decimals, so 1048575 gives ``1024.00 KB`` and 1152 gives ``1.12 KB``. All
    arithmetic is on longs, so it is exact.
    NULL stays NULL.
    """
    v = _as_col(size_bytes).cast("long")
    mag = F.abs(v)
    k = F.lit(5)
    for i in reversed(range(5)):
        k = F.when(mag < F.lit(1 << (10 * (i + 1))), F.lit(i)).otherwise(k)
    divisor = F.element_at(F.array(*[F.lit(1 << (10 * i)).cast("long") for i in range(6)]), (k + 1).cast("int"))
    whole = int_div(mag, divisor)
    frac100 = (mag - whole * divisor) * 100
    cents_floor = int_div(frac100, divisor)
    leftover2 = (frac100 - cents_floor * divisor) * 2
    round_up = (leftover2 > divisor) | ((leftover2 == divisor) & (cents_floor % 2 == 1))
    cents = whole * 100 + cents_floor + F.when(round_up, 1).otherwise(0)
    number = F.concat(
        F.when(v < 0, F.lit("-")).otherwise(F.lit("")),
        int_div(cents, F.lit(100)).cast("string"),
        F.lit("."),
        F.lpad((cents % 100).cast("string"), 2, "0"),
    )
    unit = F.element_at(F.array(*[F.lit(u) for u in SIZE_UNITS]), (k + 1).cast("int"))
    return F.when(v.isNotNull(), F.concat(number, F.lit(" "), unit))


def pct_half_up(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals on the exact ratio.

    Computed as a whole number of hundredths, so ties never depend on floating
    point. NULL when ``whole`` is 0 or NULL.
    """
    p = _as_col(part).cast("long")
    w = _as_col(whole).cast("long")
    hundredths = int_div(p * 20000 + w, w * 2)
    return F.when(w > 0, hundredths / F.lit(100.0))


def round_half_even_1(num: Column | str, den: int) -> Column:
    """``num / den`` rounded half to even to one decimal, exactly, for a
    non-negative long ``num`` and a positive integer ``den``."""
    n = _as_col(num).cast("long") * 10
    d = F.lit(den).cast("long")
    q = int_div(n, d)
    r = n - q * d
    up = (r * 2 > d) | ((r * 2 == d) & (q % 2 == 1))
    return (q + F.when(up, 1).otherwise(0)) / F.lit(10.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero.

    Works on ``timestamp_ntz`` and ``timestamp`` alike through the exact
    microsecond difference; negatives are kept, NULL in gives NULL.
    """
    micros = F.timestamp_diff("MICROSECOND", _as_col(start), _as_col(end))
    return _trunc_div(micros, 1_000_000)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero."""
    micros = F.timestamp_diff("MICROSECOND", _as_col(start), _as_col(end))
    return _trunc_div(micros, 86_400_000_000)


def _trunc_div(a: Column, d: int) -> Column:
    mag = int_div(F.abs(a), F.lit(d))
    return F.when(a < 0, -mag).otherwise(mag)


def ts_lit(text: str) -> Column:
    """A zoneless timestamp literal, read the same whatever the session zone."""
    return F.lit(text).cast("timestamp_ntz")
