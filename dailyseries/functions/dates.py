"""Parsing landed day text and deriving calendar parts.

Quote days are day-first (``dd/MM/yyyy``) but may be unpadded; weather days are
ISO (``yyyy-MM-dd``). All parsing uses the ``try_`` forms so that a bad value
becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/year with one- or two-digit day and month and a four-digit year.
DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"
# A bare ISO day.
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# An ISO day, optionally followed by a midnight time of day.
ISO_DAY_MIDNIGHT_PATTERN = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _real_day(text_ok: Column, parsed: Column) -> Column:
    # Spark accepts year 0, which is not a calendar day.
    return F.when(text_ok & (F.year(parsed) >= 1), parsed)


def day_first_date(c: Column | str) -> Column:
    """The DATE named by day-first text such as ``2/1/2020``, else NULL."""
    col = _col(c)
    return _real_day(col.rlike(DAY_FIRST_PATTERN), F.try_to_date(col, "d/M/yyyy"))


def iso_date(c: Column | str) -> Column:
    """The DATE named by ``yyyy-MM-dd`` text with nothing after it, else NULL."""
    col = _col(c)
    return _real_day(col.rlike(ISO_DAY_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def iso_date_or_midnight(c: Column | str) -> Column:
    """Like :func:`iso_date`, also accepting a trailing `` 00:00:00``."""
    col = _col(c)
    return _real_day(
        col.rlike(ISO_DAY_MIDNIGHT_PATTERN),
        F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"),
    )


def iso_week(date: Column | str) -> Column:
    """ISO-8601 week number (1 to 53)."""
    return F.weekofyear(_col(date))


def iso_week_year(date: Column | str) -> Column:
    """ISO-8601 week-numbering year: 2024-12-30 belongs to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("int")
