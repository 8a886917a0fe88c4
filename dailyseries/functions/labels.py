"""Labels and parts read from change text and rainfall."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Change text: value '(' percent ' %)' at the very start, anything after it.
CHANGE_PATTERN = r"^([+-]?\d+(?:\.\d+)?)\(([+-]?\d+(?:\.\d+)?) %\)"
# Leading number after optional white space: sign, digits with at most one
# point, ending in a digit.
LEADING_NUMBER_PATTERN = r"^\s*([-+]?\d*\.?\d+)"

# Move labels for the sign of the day's change.
MOVE_UP, MOVE_DOWN, MOVE_FLAT = "up", "down", "flat"

# Rain classes and their upper bounds in mm: 0 is no rain, then light below 10,
# moderate below 50, heavy from 50 up. Negative rainfall counts as light.
RAIN_NONE, RAIN_LIGHT, RAIN_MODERATE, RAIN_HEAVY = "No rain", "Light", "Moderate", "Heavy"
LIGHT_BELOW, MODERATE_BELOW = 10.0, 50.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def change_parts(c: Column | str) -> tuple[Column, Column]:
    """(change_value, change_percent) from text like ``-1.05(-3.52 %)``.

    Both are 0.0 when the text does not start with the full pattern, and for
    NULL or empty text.
    """
    col = _col(c)
    matched = F.coalesce(col.rlike(CHANGE_PATTERN), F.lit(False))
    value = F.regexp_extract(col, CHANGE_PATTERN, 1).try_cast("double")
    percent = F.regexp_extract(col, CHANGE_PATTERN, 2).try_cast("double")
    zero = F.lit(0.0)
    return (
        F.when(matched, F.coalesce(value, zero)).otherwise(zero),
        F.when(matched, F.coalesce(percent, zero)).otherwise(zero),
    )


def move_label(c: Column | str) -> Column:
    """'up', 'down' or 'flat' from the sign of the leading number, else NULL."""
    col = _col(c)
    number = F.when(
        col.rlike(LEADING_NUMBER_PATTERN),
        F.regexp_extract(col, LEADING_NUMBER_PATTERN, 1).try_cast("double"),
    )
    return (
        F.when(number > 0, F.lit(MOVE_UP))
        .when(number < 0, F.lit(MOVE_DOWN))
        .when(number == 0, F.lit(MOVE_FLAT))
    )


def rain_class(c: Column | str) -> Column:
    """Rain class of a rainfall amount; NULL stays NULL."""
    col = _col(c)
    return (
        F.when(col == 0, F.lit(RAIN_NONE))
        .when(col < LIGHT_BELOW, F.lit(RAIN_LIGHT))
        .when(col < MODERATE_BELOW, F.lit(RAIN_MODERATE))
        .when(col >= MODERATE_BELOW, F.lit(RAIN_HEAVY))
    )
