"""Keeping the first or the latest row of each key.

Both avoid a window over the key: a hot key (a market index landed thousands of
times) would put all its rows into one task. Instead the winner of each key is
found with an aggregate, which combines partial results on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_FLAG = "_is_first"


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def flag_first_per_key(
    df: DataFrame, keys: Sequence[str], position: str, seen: DataFrame | None = None
) -> DataFrame:
    """Add ``_is_first``: whether the row has the smallest ``position`` of its key.

    No row of a key in ``seen`` (one row per key met earlier) is a first one.

    ``position`` must be unique within a key. Rows whose key has a NULL part get
    NULL. The winners are joined back on key and position together, which spreads
    evenly over tasks however skewed the keys are.
    """
    firsts = (
        df.filter(~_any_null(keys))
        .groupBy(*keys)
        .agg(F.min(position).alias(position))
    )
    if seen is not None:
        firsts = firsts.join(seen.select(*keys), list(keys), "left_anti")
    firsts = firsts.select(*keys, position, F.lit(True).alias(FIRST_FLAG))
    no_null_key = ~_any_null(keys)
    flagged = df.join(firsts, [*keys, position], "left").select(*df.columns, FIRST_FLAG)
    return flagged.withColumn(
        FIRST_FLAG,
        F.when(no_null_key, F.coalesce(F.col(FIRST_FLAG), F.lit(False))),
    )


def first_per_key(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Rows that come first in ``position`` order within their key.

    Rows with a NULL key part have no duplicates and are all kept.
    """
    cols = df.columns
    flagged = flag_first_per_key(df, keys, position)
    return flagged.filter(F.coalesce(F.col(FIRST_FLAG), F.lit(True))).select(*cols)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple.

    ``order`` is compared left to right with NULL lowest. ``max_by`` is a
    partial aggregate, so a hot key does not gather its rows in one task.
    """
    cols = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in cols])
    winner = F.max_by(row, F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
