"""Clock expressions on integer HHMM values (930 is 09:30).

These are the delay jobs' time features. They are text manipulations of
the decimal clock, not time-of-day parsing, so out-of-range values go
through unchecked: 2400 gives 1440 and 2530 gives 1530.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_pad(col: Column, width: int = 4) -> Column:
    """Decimal text of ``col`` left-padded with '0'; a longer value is cut to ``width``."""
    return F.lpad(col.cast("string"), width, "0")


def slice_text(col: Column, pos: int, length: int) -> Column:
    """1-based substring."""
    return F.substring(col, pos, length)


def to_int(col: Column) -> Column:
    """Text to integer; text that is not an integer gives null."""
    return col.try_cast("int")


def clock_to_minutes(col: Column) -> Column:
    """HHMM to minutes after midnight: hour * 60 + minute, with no range check.

    The clock is padded to four characters (or cut to its first four); hour is
    characters 1-2 and minute 3-4. A part that is not an integer gives null,
    so -45 ('0-45') is null while -130 gives -30.
    """
    padded = zero_pad(col)
    return to_int(slice_text(padded, 1, 2)) * 60 + to_int(slice_text(padded, 3, 2))


def pair_mean(a: Column, b: Column) -> Column:
    """Row-wise mean of two numbers as a double; null if either is null."""
    return (a.cast("double") + b.cast("double")) / 2


def clock_value_to_minutes(value: int | None) -> int | None:
    """The conversion of ``clock_to_minutes`` for one Python integer."""
    if value is None:
        return None
    text = str(value).rjust(4, "0")[:4]
    try:
        return int(text[:2]) * 60 + int(text[2:4])
    except ValueError:
        return None
