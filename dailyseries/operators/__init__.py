"""Reusable DataFrame operators built from native Spark expressions."""

from dailyseries.operators.correlation import pairwise_correlation
from dailyseries.operators.dedup import first_per_key, flag_first_per_key, latest_per_key
from dailyseries.operators.extremes import group_extremes, pair_extremes, rows_at_value
from dailyseries.operators.shares import category_share, percent_of_total
from dailyseries.operators.sums import exact_mean, exact_sum
from dailyseries.operators.upsert import last_row_per_key, upsert
from dailyseries.operators.windows import trailing_means

__all__ = [
    "pairwise_correlation",
    "first_per_key",
    "flag_first_per_key",
    "latest_per_key",
    "group_extremes",
    "pair_extremes",
    "rows_at_value",
    "category_share",
    "percent_of_total",
    "exact_mean",
    "exact_sum",
    "last_row_per_key",
    "upsert",
    "trailing_means",
]
