"""Reading numbers from landed text.

Landed measures arrive as text. A field reads as a number only when the whole
text is a finite decimal numeral: an optional sign, digits with an optional
point (``12``, ``12.``, ``.5``), an optional exponent, and white space around it.
Thousands separators, type suffixes (``1d``), ``NaN`` and ``Infinity`` do not
read. Spark's own cast accepts some of those, so the text is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal numeral with optional sign and exponent, white space around it.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# An optionally signed integer numeral, white space around it.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a finite decimal numeral; NULL text gives NULL."""
    return _col(c).rlike(DECIMAL_PATTERN)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed integer numeral."""
    return _col(c).rlike(INTEGER_PATTERN)


def decimal_number(c: Column | str) -> Column:
    """The text as a DOUBLE, or NULL when it is not a finite decimal numeral.

    An exponent too large for a double gives infinity in the cast, which is not
    finite, so it reads as NULL too.
    """
    col = _col(c)
    # The cast ignores the surrounding white space the pattern allows.
    value = col.try_cast("double")
    return F.when(
        is_decimal_text(col) & (F.abs(value) != F.lit(float("inf"))), value
    )


def integer_number(c: Column | str) -> Column:
    """The text as a BIGINT, or NULL when it is not an integer numeral or overflows."""
    col = _col(c)
    return F.when(is_integer_text(col), col.try_cast("bigint"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
