"""Order-independent sums and means of doubles.

A plain DOUBLE sum depends on the order rows meet in, so a repartitioned run can
differ in the last digit. Summing the values as DECIMAL is exact, so every
partitioning gives the same result, and casting back through text gives the
double nearest to the exact sum. A value too large for the decimal falls back to
the DOUBLE sum for that group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nearest_double(dec: Column) -> Column:
    # Decimal text parses to the correctly rounded double.
    return dec.cast("string").cast("double")


def exact_sum(c: Column | str) -> Column:
    """Aggregate: the double nearest to the exact sum of the non-NULL values."""
    col = _col(c)
    dec = col.try_cast(DECIMAL_TYPE)
    total = F.try_sum(dec)
    lost = F.count_if(col.isNotNull() & dec.isNull())
    usable = (lost == 0) & (total.isNotNull() | (F.count(col) == 0))
    return F.when(usable, _nearest_double(total)).otherwise(F.sum(col))


def exact_mean(c: Column | str) -> Column:
    """Aggregate: the double nearest to the exact mean of the non-NULL values."""
    col = _col(c)
    dec = col.try_cast(DECIMAL_TYPE)
    total = F.try_sum(dec)
    n = F.count(col)
    lost = F.count_if(col.isNotNull() & dec.isNull())
    mean = F.try_divide(total, n)
    usable = (lost == 0) & mean.isNotNull()
    return F.when(n == 0, F.lit(None).cast("double")).when(
        usable, _nearest_double(mean)
    ).otherwise(F.avg(col))
