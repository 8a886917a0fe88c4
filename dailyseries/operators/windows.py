"""Trailing means over a fixed number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.operators.sums import DECIMAL_TYPE


def trailing_means(
    df: DataFrame, value: str, sizes: Sequence[int], keys: Sequence[str], order: Sequence[Column], prefix: str
) -> DataFrame:
    """Add ``<prefix><n>`` for each ``n``: the mean over the row and the ``n - 1`` before it.

    NULL until the frame holds ``n`` rows, or if one of them is NULL. A frame's sum is
    the difference of two running DECIMAL sums, which all sizes share; it is exact and
    costs one pass whatever ``n`` is. A frame with a value too large for the decimal
    falls back to DOUBLE sums. One daily series has at most a few rows per calendar day,
    so a partition of the window is bounded by the length of the calendar, not by the
    size of the data.
    """
    ordered = Window.partitionBy(*keys).orderBy(*order)
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    number = F.col(value)
    exact = number.try_cast(DECIMAL_TYPE)
    totals = {
        "_exact": F.try_sum(F.coalesce(exact, F.lit(0).cast(DECIMAL_TYPE))),
        "_double": F.sum(F.coalesce(number, F.lit(0.0))),
        "_large": F.sum((number.isNotNull() & exact.isNull()).cast("int")),
        "_nulls": F.sum(number.isNull().cast("int")),
    }
    df = df.select(
        "*", F.row_number().over(ordered).alias("_rows"), *[t.over(running).alias(n) for n, t in totals.items()]
    )
    before = F.struct(*totals)
    df = df.select("*", *[F.lag(before, n).over(ordered).alias(f"_before_{n}") for n in sizes])
    means = []
    for n in sizes:
        # The first full frame has nothing before it.
        frame = {
            t: F.when(F.col("_rows") == n, F.col(t)).otherwise(F.try_subtract(F.col(t), F.col(f"_before_{n}.{t}")))
            for t in totals
        }
        mean = F.try_divide(frame["_exact"], F.lit(n)).cast("string").cast("double")
        mean = F.when(frame["_large"] == 0, mean)
        full = (F.col("_rows") >= n) & (frame["_nulls"] == 0)
        means.append(F.when(full, F.coalesce(mean, frame["_double"] / n)).alias(f"{prefix}{n}"))
    kept = [c for c in df.columns if c not in ("_rows", *totals) and not c.startswith("_before_")]
    return df.select(*kept, *means)
