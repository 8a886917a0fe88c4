"""Tables that a stream keeps current, of which each micro-batch touches only a part.

Rows lie in buckets by a hash of their key, one partition folder each. A batch reads the
buckets its own keys fall into and replaces those alone, which also keeps their files few.

A replacement is first written in full beside the tables and marked with its batch number.
A batch that is run again after a stop finds the mark and only repeats the replacement;
without the mark the tables are still those of the batch before. The first batch of a
stream starts from nothing and overwrites whatever an earlier stream left in the folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"
STAGED, MARK = "_staged", "_staged_batch"


def read_or_none(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class KeptTables:
    """The tables of one stream under ``root``: name -> (schema, key columns)."""

    def __init__(self, root: str, tables: dict[str, tuple[T.StructType, Sequence[str]]], buckets: int = 16) -> None:
        self.root, self.tables, self.buckets = root, tables, buckets

    def path(self, *names: str) -> str:
        return os.path.join(self.root, *names)

    def bucket(self, name: str) -> Column:
        return F.pmod(F.xxhash64(*self.tables[name][1]), F.lit(self.buckets)).cast("int")

    def current(self, spark: SparkSession, name: str) -> DataFrame:
        """The whole table."""
        schema = self.tables[name][0]
        found = read_or_none(spark, T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())]), self.path(name))
        return spark.createDataFrame([], schema) if found is None else found.select(*schema.fieldNames())

    def touched(self, name: str, changes: DataFrame, batch_id: int) -> DataFrame:
        """The rows in the buckets that the keys of ``changes`` fall into; nothing for the first batch."""
        spark, schema = changes.sparkSession, self.tables[name][0]
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        numbers = self.numbers(name, changes)
        stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())]))
        return stored.parquet(self.path(name)).where(F.col(BUCKET).isin(numbers)).select(*schema.fieldNames())

    def numbers(self, name: str, rows: DataFrame) -> list[int]:
        """The buckets, of which there are few, that the keys of ``rows`` fall into."""
        return [r[0] for r in rows.select(self.bucket(name)).distinct().collect()]

    def finished(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether this batch had done its work before a stop; what was left of it is done now."""
        marked = read_or_none(spark, "batch_id long", self.path(MARK))
        if batch_id == 0 or marked is None or marked.where(F.col("batch_id") == batch_id).isEmpty():
            return False
        self._replace(spark)
        return True

    def replace(self, batch_id: int, rows: dict[str, DataFrame]) -> None:
        """Replace the buckets that ``rows`` (whole buckets of every table) fall into."""
        spark = next(iter(rows.values())).sparkSession
        for name, table in rows.items():
            table = table.select(*self.tables[name][0].fieldNames(), self.bucket(name).alias(BUCKET))
            target = self.path(name) if batch_id == 0 else self.path(STAGED, name)
            table.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").partitionBy(BUCKET).parquet(target)
        spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite").parquet(self.path(MARK))
        if batch_id:
            self._replace(spark)

    def _replace(self, spark: SparkSession) -> None:
        for name, (schema, _) in self.tables.items():
            full = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
            staged = spark.read.schema(full).parquet(self.path(STAGED, name)).hint("rebalance", F.col(BUCKET))
            staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path(name))
