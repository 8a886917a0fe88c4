"""Rounding as Python's ``round`` does.

Python rounds the exact binary value of a double, ties to even, so 27.15 (stored
as 27.149999...) becomes 27.1. Spark's ``round`` and ``bround`` round the
shortest decimal form instead and give 27.2. ``format_number`` uses Java's
``DecimalFormat`` with HALF_EVEN, which decides on the exact binary value, so
formatting and reading back gives Python's result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str, places: int) -> Column:
    """``round(x, places)`` with Python semantics; NULL, NaN and infinities pass through.

    Adding 0.0 turns a negative zero such as ``-0.00`` into 0.0. Infinities
    format as a symbol that does not read back, so they fall through to the
    input value.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.format_number(col, places), ",", "")
    return F.coalesce(text.try_cast("double") + F.lit(0.0), col)
