"""Stream sources and helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyseries.sources.tables import SCHEMAS

BATCH = "batch_id"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder or a glob) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one of the landed tables.

    A stream source needs a folder or a pattern, so the table path is given
    as a pattern that matches the table whether it is one file or a folder.
    """
    pattern = os.path.join(data_dir, f"{name}.parque[t]")
    return read_stream(spark, pattern, SCHEMAS[name], max_files_per_trigger)


def batch_path(root: str, batch_id: int) -> str:
    """Folder written by one micro-batch."""
    return os.path.join(root, f"{BATCH}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All batch folders under ``root`` (those with a smaller batch id if ``before``).

    A missing root reads as an empty table, as before the first batch.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType(), True)])
    try:
        df = spark.read.schema(full).parquet(root)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    return df.filter(F.col(BATCH) < before) if before is not None else df


def run_available(query) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
