"""Streaming weather: cleaning as rows land, and weekly rainfall kept current."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dailyseries.functions import iso_date, iso_week
from dailyseries.operators.dedup import latest_per_key
from dailyseries.operators.sums import exact_sum
from dailyseries.plans.weather import clean_weather
from dailyseries.session import new_work_path
from dailyseries.sources.tables import CLEAN_WEATHER
from dailyseries.streaming.common import run_available, table_stream
from dailyseries.streaming.kept import KeptTables

WEEKLY = "weekly"
WEEK_KEY = ["station", "year", "week"]
WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("week", T.IntegerType(), True),
        T.StructField("sum_prcp", T.DoubleType(), True),
    ]
)


def weekly_table(out: str) -> KeptTables:
    return KeptTables(out, {WEEKLY: (WEEKLY_SCHEMA, WEEK_KEY)})


def start_clean_weather(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean each landed row on its own and append it to Parquet files at ``out``.

    Cleaning is per row, so the stream needs no state beyond the file sink's
    log of committed files, which makes it exactly-once across restarts.
    """
    writer = (
        clean_weather(stream)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def clean_weather_output(spark: SparkSession, out: str) -> DataFrame:
    """The cleaned rows committed so far."""
    return spark.read.schema(CLEAN_WEATHER).parquet(out)


def start_weekly_rainfall(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep rainfall per station, calendar year and ISO week current as rows land.

    There is no watermark: a row landing months late still updates its week.
    The state holds one running sum per station week, so it grows with the
    number of stations and weeks, not with the rows. A micro-batch brings only the
    weeks that changed, and only their buckets of the weekly table are written again.
    """
    date = iso_date("time")
    weekly = (
        clean_weather(stream)
        .groupBy("station", F.year(date).alias("year"), iso_week(date).alias("week"))
        .agg(exact_sum("prcp").alias("sum_prcp"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # Counted first, as the stream's sums are only saved if the batch is computed.
        changed = batch.persist()
        changed.count()
        try:
            if not tables.finished(batch.sparkSession, batch_id):
                stored = tables.touched(WEEKLY, changed, batch_id).withColumn("newer", F.lit(0))
                both = stored.unionByName(changed.withColumn("newer", F.lit(1)))
                tables.replace(batch_id, {WEEKLY: latest_per_key(both, WEEK_KEY, [F.col("newer")])})
        finally:
            changed.unpersist()

    tables = weekly_table(out)
    writer = weekly.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def weekly_rainfall_output(spark: SparkSession, out: str) -> DataFrame:
    """The weekly table after the last micro-batch."""
    return weekly_table(out).current(spark, WEEKLY).orderBy(*WEEK_KEY)


def stream_clean_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed weather as a stream and return the cleaned rows."""
    root = new_work_path(spark, "stream_clean_weather")
    query = start_clean_weather(
        table_stream(spark, data_dir, "weather_raw"), os.path.join(root, "out"), os.path.join(root, "checkpoint")
    )
    run_available(query)
    return clean_weather_output(spark, os.path.join(root, "out"))


def stream_weekly_rainfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rainfall kept by a stream over the landed weather."""
    root = new_work_path(spark, "stream_weekly_rainfall")
    query = start_weekly_rainfall(
        table_stream(spark, data_dir, "weather_raw"), os.path.join(root, "out"), os.path.join(root, "checkpoint")
    )
    run_available(query)
    return weekly_rainfall_output(spark, os.path.join(root, "out"))
