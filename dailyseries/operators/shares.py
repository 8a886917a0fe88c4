"""Counts per category and their percent of a series' total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.functions.rounding import round_half_even


def percent_of_total(
    df: DataFrame, value: str, keys: Sequence[str], places: int, name: str = "percent"
) -> DataFrame:
    """Add ``value * 100.0 / total of value per keys``, rounded as Python does.

    The input is already aggregated (a few rows per series), so the window over
    the series key is small whatever the size of the raw data. A zero total
    gives NULL.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(*keys))
    ratio = F.try_divide(F.col(value) * F.lit(100.0), total.cast("double"))
    return df.withColumn(name, round_half_even(ratio, places))


def category_share(
    df: DataFrame,
    category: str,
    keys: Sequence[str] = (),
    count_name: str = "rows",
    places: int = 2,
    with_null: bool = False,
) -> DataFrame:
    """Row count and percent per series and category.

    Rows with a NULL category are left out, or form one of their own if ``with_null``.
    ``groupBy().count()`` combines partial counts on the map side, so a series
    holding a large share of all rows does not load one task.
    """
    counted = (
        df.filter(F.col(category).isNotNull() | F.lit(with_null))
        .groupBy(*keys, category)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return percent_of_total(counted, count_name, keys, places)
