"""A stored table kept as whole versions under one folder.

A version's rows are written to their own folder first and the version is listed
last. A run that stops part-way leaves the listed versions whole, and the next run
starts from the newest of them.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyseries.sources.files import write_parquet

LISTED = "complete_versions"


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the versions written in full, oldest first."""
    try:
        listed = spark.read.schema("version string, number long").parquet(os.path.join(folder, LISTED, "*"))
        return [r.version for r in listed.orderBy("number").collect()]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_version(spark: SparkSession, folder: str, version: str, schema: T.StructType) -> DataFrame:
    """The rows of one version."""
    return spark.read.schema(schema).parquet(os.path.join(folder, "store", version))


def write_version(df: DataFrame, folder: str, version: str) -> None:
    """Write the rows of a version, which is not listed yet."""
    write_parquet(df, os.path.join(folder, "store", version))


def list_version(spark: SparkSession, folder: str, version: str) -> None:
    """List a version as complete, after all that belongs to it is written."""
    number = F.lit(len(complete_versions(spark, folder))).cast("long").alias("number")
    write_parquet(spark.range(1).select(F.lit(version).alias("version"), number), os.path.join(folder, LISTED, version))
