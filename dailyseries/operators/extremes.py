"""Rows at a group's maximum or minimum, every tie kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_extremes(
    df: DataFrame, keys: Sequence[str], high: str, low: str, high_name: str, low_name: str
) -> DataFrame:
    """Largest ``high`` and smallest ``low`` per group."""
    return df.groupBy(*keys).agg(F.max(high).alias(high_name), F.min(low).alias(low_name))


def rows_at_value(
    df: DataFrame, targets: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Rows of ``df`` whose ``value`` equals the group's target value.

    ``targets`` has ``keys`` and ``value``. The value is part of the join key,
    so rows of one large group spread over tasks by value, and a NULL value
    never matches.
    """
    return df.join(targets.filter(F.col(value).isNotNull()), [*keys, value], "left_semi")


def pair_extremes(highs: DataFrame, lows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every high row with every low row of the same group: m x n rows.

    Groups missing either side yield nothing.
    """
    return highs.join(lows, list(keys), "inner")
