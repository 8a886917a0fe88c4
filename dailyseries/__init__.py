"""Daily time-series analytics on Spark.

The package turns landed stock quotes and station weather into clean tables and
reports. Every operator is a plain function from DataFrames to a DataFrame built
from native Spark expressions, so one code path serves one series or thousands:
the series key (``symbol`` or ``station``) is always part of the grouping.

Subpackages:

* ``functions``  column expressions: number and date parsing, rounding, labels.
* ``operators``  reusable DataFrame operators: dedup, shares, extremes, sums,
  upsert, correlation, moving averages.
* ``sources``    declared schemas, table and file readers, page flattening, sinks,
  and table browsing.
* ``plans``      the jobs: one function per report or cleaning step.
* ``streaming``  Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
