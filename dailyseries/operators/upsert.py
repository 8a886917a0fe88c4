"""Upserting rows into a keyed table: insert new keys, replace existing ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailyseries.operators.dedup import latest_per_key


def last_row_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """The last row of each key in ``order``; rows with a NULL key are dropped."""
    return latest_per_key(df.filter(F.col(key).isNotNull()), [key], order)


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in ``changes``, plus all of ``changes``.

    ``changes`` must hold one row per key. The anti join shuffles both sides by
    a unique key, so no task gets more than its share; replaying the same
    changes gives the same table.
    """
    kept = target.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.select(*target.columns))
