"""Pairwise Pearson correlation as a long table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _varies(column: str, other: str) -> Column:
    used = F.when(F.col(other).isNotNull(), F.col(column))
    return F.min(used) < F.max(used)


def pairwise_correlation(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """``(keys..., col_x, col_y, corr)`` for every ordered pair of ``columns``.

    Each pair uses the rows where both values are present. ``regr_sxx``,
    ``regr_syy`` and ``regr_sxy`` skip such rows by themselves and merge
    partial results, so one aggregate pass computes all pairs. The result is NULL
    for fewer than two rows or a column whose used values are all equal (compared
    exactly, as rounding can leave such a column a tiny variance); any other column
    correlates with itself at exactly 1. Each unordered pair is computed once and emitted both
    ways, so corr(x, y) equals corr(y, x) exactly.
    """
    aggs = []
    names = {}
    for i, x in enumerate(columns):
        for y in columns[i:]:
            name = f"_c_{x}_{y}"
            sxy = F.regr_sxy(F.col(y), F.col(x))
            sxx = F.regr_sxx(F.col(y), F.col(x))
            syy = F.regr_syy(F.col(y), F.col(x))
            quotient = F.lit(1.0) if x == y else F.try_divide(sxy, F.sqrt(sxx * syy))
            varies = _varies(x, y) & _varies(y, x)
            aggs.append(F.when(varies, quotient).alias(name))
            names[(x, y)] = names[(y, x)] = name
    wide = df.groupBy(*keys).agg(*aggs)
    cells = [
        F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), F.col(names[(x, y)]).alias("corr"))
        for x in columns
        for y in columns
    ]
    return wide.select(*keys, F.inline(F.array(*cells)))
