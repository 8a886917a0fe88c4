"""Streaming page flattening: records appear once their crawl prefix is complete.

Pages of a crawl may land late or out of order. Per crawl, the stream remembers the
next page due and the records so far, and keeps the pages that wait for it. A batch
appends the records of the pages it completes. Only if a page lands again whose records
were written already is its crawl flattened anew, from all its landed pages; the new
run's records then stand for those of the old one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dailyseries.plans.ingest import crawl_pages, page_records
from dailyseries.session import new_work_path
from dailyseries.sources.tables import QUOTE_FIELDS, QUOTE_PAGES
from dailyseries.streaming.common import batch_path, read_batches, run_available, table_stream
from dailyseries.streaming.kept import BUCKET, KeptTables

LANDED, RECORDS, CRAWLS, WAITING = "landed", "records", "crawls", "waiting"
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("page_index", T.IntegerType(), True),
        T.StructField("record_pos", T.LongType(), True),
        *[T.StructField(f, T.StringType(), True) for f in QUOTE_FIELDS],
    ]
)


RUN_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("run", T.LongType(), True)])
LANDED_SCHEMA = T.StructType(QUOTE_PAGES.fields + [T.StructField(BUCKET, T.IntegerType(), True)])
CRAWL_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.LongType(), True),
        T.StructField("next_page", T.IntegerType(), True),
        T.StructField("records", T.LongType(), True),
        T.StructField("run", T.LongType(), True),
    ]
)


def crawl_state(out: str) -> KeptTables:
    return KeptTables(out, {CRAWLS: (CRAWL_SCHEMA, ["crawl_id"]), WAITING: (QUOTE_PAGES, ["crawl_id"])})


def flatten_page_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Land one micro-batch of pages and append the records that are due now."""
    spark, state = batch.sparkSession, crawl_state(out)
    if state.finished(spark, batch_id):
        return
    batch = batch.select(*QUOTE_PAGES.fieldNames())
    landed = os.path.join(out, LANDED)
    batch.withColumn(BUCKET, state.bucket(CRAWLS)).write.mode("overwrite").partitionBy(BUCKET).parquet(
        batch_path(landed, batch_id)
    )
    crawls = state.touched(CRAWLS, batch, batch_id)
    pages = state.touched(WAITING, batch, batch_id).unionByName(batch)
    again = batch.join(crawls, "crawl_id").where("page_index < next_page").select("crawl_id").distinct()
    numbers = state.numbers(CRAWLS, again)
    if numbers:
        earlier = read_batches(spark, landed, LANDED_SCHEMA, before=batch_id).where(F.col(BUCKET).isin(numbers))
        pages = pages.unionByName(earlier.join(again, "crawl_id", "left_semi").select(*batch.columns))
    start = [F.lit(1).alias("next_page"), F.lit(0).cast("long").alias("records"), F.lit(batch_id).cast("long").alias("run")]
    new = batch.select("crawl_id").distinct().join(crawls, "crawl_id", "left_anti").union(again)
    frontier = crawls.join(again, "crawl_id", "left_anti").unionByName(new.select("crawl_id", *start))
    staged = crawl_pages(pages, frontier).persist()
    try:
        records = page_records(staged).join(frontier.select("crawl_id", "run"), "crawl_id")
        records.write.mode("overwrite").parquet(batch_path(os.path.join(out, RECORDS), batch_id))
        gained = staged.groupBy("crawl_id").agg(
            F.count_if("kept").cast("int").alias("pages"), F.sum("n_records").cast("long").alias("more")
        )
        moved = frontier.join(gained, "crawl_id", "left").select(
            "crawl_id", (F.col("next_page") + F.coalesce("pages", F.lit(0))).alias("next_page"),
            (F.col("records") + F.coalesce("more", F.lit(0))).alias("records"), "run",
        )
        state.replace(batch_id, {CRAWLS: moved, WAITING: staged.where("not kept")})
    finally:
        staged.unpersist()


def start_flatten_quote_pages(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flatten landed pages as they arrive."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: flatten_page_batch(batch, batch_id, out)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def flattened_output(spark: SparkSession, out: str) -> DataFrame:
    """Current records: per crawl, those of its last run."""
    written = read_batches(spark, os.path.join(out, RECORDS), RUN_SCHEMA)
    runs = crawl_state(out).current(spark, CRAWLS).select("crawl_id", "run")
    return written.join(runs, ["crawl_id", "run"], "left_semi").select(*RECORD_SCHEMA.fieldNames())


def stream_flatten_quote_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed pages as a stream and return the current records."""
    root = new_work_path(spark, "stream_flatten_quote_pages")
    query = start_flatten_quote_pages(
        table_stream(spark, data_dir, "quote_pages"), os.path.join(root, "out"), os.path.join(root, "checkpoint")
    )
    run_available(query)
    return flattened_output(spark, os.path.join(root, "out"))
