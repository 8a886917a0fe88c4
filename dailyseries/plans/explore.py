"""Browsing datasets: what can be read, schemas, counts, previews and SQL.

These work on any Parquet dataset. Reading is per dataset, so one unreadable
path is reported and the rest carry on.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyseries.sources.tables import TABLE_NAMES, read_table, table_path

log = logging.getLogger(__name__)
# A damaged file can surface as either, depending on when Spark reads it.
READ_ERRORS = (PySparkException, Py4JJavaError)

BROWSE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("readable", T.BooleanType(), False),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("column_count", T.IntegerType(), True),
    ]
)
DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)
PREVIEW_ROWS = 50


def read_each(spark: SparkSession, paths: dict[str, str]) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Open each path as its own dataset: (readable frames, errors by name)."""
    frames, errors = {}, {}
    for name, path in paths.items():
        try:
            frames[name] = spark.read.parquet(path)
        except READ_ERRORS as exc:
            log.warning("cannot read %s at %s: %s", name, path, exc)
            errors[name] = str(exc)
    return frames, errors


def browse_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per requested dataset: readable, its rows and columns.

    A dataset that opens but fails while it is counted is unreadable too.
    """
    frames, _ = read_each(spark, paths)
    rows = []
    for name in paths:
        try:
            found = (True, frames[name].count(), len(frames[name].columns)) if name in frames else (False, None, None)
        except READ_ERRORS as exc:
            log.warning("cannot count %s: %s", name, exc)
            found = (False, None, None)
        rows.append((name, *found))
    return spark.createDataFrame(rows, BROWSE_SCHEMA)


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each frame, repeated rows counted each time."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def describe_schema(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Column names, types (Spark's short names) and nullability of each frame."""
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for name, df in frames.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def preview_rows(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` rows, in no promised order."""
    return df.limit(n)


def run_sql(spark: SparkSession, df: DataFrame, query: str, view: str = "t") -> DataFrame:
    """Run user SQL over ``df`` exposed as a temporary view named ``view``."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)


# Jobs over a data folder.

MISSING_TABLE = "missing_table"
# Reference SQL (DuckDB): row counts of the landed and stored tables.
ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in TABLE_NAMES
)
# Example query for the SQL page: landed rows and distinct day texts per symbol.
EXAMPLE_SQL = (
    "SELECT symbol, count(*) AS rows, count(DISTINCT Ngay) AS day_texts "
    "FROM t GROUP BY symbol ORDER BY symbol"
)


def _paths(data_dir: str, names: Sequence[str]) -> dict[str, str]:
    return {n: table_path(data_dir, n) for n in names}


def browse_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readability and size of the landed tables and of one that does not exist."""
    return browse_tables(spark, _paths(data_dir, [*TABLE_NAMES, MISSING_TABLE]))


def describe_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemas of the landed and stored tables as the files carry them."""
    frames, _ = read_each(spark, _paths(data_dir, TABLE_NAMES))
    return describe_schema(spark, frames)


def row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each landed and stored table."""
    frames, _ = read_each(spark, _paths(data_dir, TABLE_NAMES))
    return row_counts(frames)


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 50-row preview of the raw quotes."""
    return preview_rows(read_table(spark, data_dir, "quotes_raw"))


def run_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example SQL over the raw quotes exposed as ``t``."""
    return run_sql(spark, read_table(spark, data_dir, "quotes_raw"), EXAMPLE_SQL)
