"""Number recognition for text cells and tokens.

A number is a decimal literal with an optional sign, fraction and
exponent (``3``, ``-0.25``, ``1.0``, ``.5``, ``2e3``).  Words such as
``NaN``, ``null`` or ``?`` are not numbers.  Checking the text first keeps
ANSI casts from failing on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INTEGER = r"[+-]?[0-9]+"
NUMBER_RE = f"^{NUMBER}$"
INTEGER_RE = f"^{INTEGER}$"


def is_number(text: Column) -> Column:
    """True when ``text`` (already trimmed) is a decimal number."""
    return F.coalesce(text.rlike(NUMBER_RE), F.lit(False))


def to_number(text: Column) -> Column:
    """``text`` as a double, or null when it is not a number."""
    return F.when(is_number(text), text.try_cast("double"))


def to_long(text: Column) -> Column:
    """``text`` as an exact 64-bit integer, or null (no rounding through double)."""
    return F.when(text.rlike(INTEGER_RE), text.try_cast("bigint"))


def integral_code(cell: Column) -> Column:
    """Integer code of a cell holding an integral number after trimming.

    ``'1'``, ``' 1'``, ``'1.0'`` and ``'1  '`` give 1; anything else,
    including null, gives null.
    """
    value = to_number(F.trim(cell))
    return F.when(
        (value == F.floor(value)) & (F.abs(value) < F.lit(2.0**31)), value.cast("int")
    )
