"""Helpers the operators share: written intermediate tables and running totals."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.session import new_work_path
from dailyseries.sources.tables import table_path

# Makes Spark delete the shuffle files of an action when it ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables written here


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: later steps see the same rows even if an executor is lost,
    and values that depend on how rows were split stay fixed. Shuffle files behind
    the table are of no more use and are deleted.
    """
    path = new_work_path(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_SHUFFLES)
    conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(CLEAN_SHUFFLES, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the folders of tables that :func:`written` made and nothing reads any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_tasks(spark: SparkSession) -> int:
    """Number of tasks a shuffle of this session is dealt to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_start(
    df: DataFrame, group: list[str], bucket: str, order: list[Column], amount: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    ``bucket`` cuts each group into ranges that follow ``order``. Rows are sorted
    within a bucket only, and bucket totals are added up separately, so that one
    large group is spread over as many tasks as it has buckets.
    """
    df = df.withColumn("_amount", amount)
    key = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_k{i}") for i, c in enumerate(group)]
    gone = [F.col(c).isNull().alias(f"_n{i}") for i, c in enumerate(group)]
    names = [f"_{x}{i}" for i in range(len(group)) for x in "kn"]
    df = df.select("*", *key, *gone)
    totals = df.groupBy(*names, bucket).agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(*names).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *names, bucket, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")
    )
    local = Window.partitionBy(*names, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_within", F.coalesce(F.sum("_amount").over(local), F.lit(0)))
        .join(totals, [*names, bucket])
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop(*names, "_amount", "_before", "_within")
    )


def hash_position(*columns: str) -> Column:
    """A repeatable pseudo-random position in [0, 1) for each row."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def by_length(texts: Iterable[str | None], characters: int = 4_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``characters`` at most; null reads as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part
