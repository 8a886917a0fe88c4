"""Streaming quote cleaning with deduplication that survives restarts.

Within a symbol, records arrive in landing order. A record is a duplicate when
its day text was seen before, in this micro-batch (an earlier position) or in
any earlier one. The seen day texts are a table under the output folder, in
buckets by a hash of symbol and day text. A batch reads and replaces only the
buckets its own days fall into, and compares one row per day with them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dailyseries.plans.cleaning import REASON, to_clean_quotes, with_reject_reason
from dailyseries.session import new_work_path
from dailyseries.sources.tables import CLEAN_QUOTE, QUOTES_RAW
from dailyseries.streaming.common import batch_path, read_batches, run_available, table_stream
from dailyseries.streaming.kept import KeptTables

CLEAN, REJECTED, SEEN = "clean", "rejected", "seen"
SEEN_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType(), True), T.StructField("Ngay", T.StringType(), True)]
)
REJECTED_SCHEMA = T.StructType(QUOTES_RAW.fields + [T.StructField(REASON, T.StringType(), True)])


def seen_days(out: str) -> KeptTables:
    return KeptTables(out, {SEEN: (SEEN_SCHEMA, ["symbol", "Ngay"])})


def clean_quote_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Judge one micro-batch against the day texts seen before it and write the results."""
    tables = seen_days(out)
    if tables.finished(batch.sparkSession, batch_id):
        return
    seen = tables.touched(SEEN, batch.where("Ngay is not null"), batch_id)
    judged = with_reject_reason(batch, ["symbol"], "source_pos", seen=seen).persist()
    try:
        clean = to_clean_quotes(judged.filter(F.col(REASON).isNull()), "source_pos")
        clean.write.mode("overwrite").parquet(batch_path(os.path.join(out, CLEAN), batch_id))
        rejected = judged.filter(F.col(REASON).isNotNull()).select(*QUOTES_RAW.fieldNames(), REASON)
        rejected.write.mode("overwrite").parquet(batch_path(os.path.join(out, REJECTED), batch_id))
        first_seen = judged.filter(
            F.col("Ngay").isNotNull() & (F.coalesce(F.col(REASON), F.lit("")) != F.lit("duplicate_date"))
        ).select("symbol", "Ngay")
        tables.replace(batch_id, {SEEN: seen.unionByName(first_seen)})
    finally:
        judged.unpersist()


def start_clean_quotes(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean raw quote records as they land; clean rows and the quarantine append per batch."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: clean_quote_batch(batch, batch_id, out)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def clean_quotes_output(spark: SparkSession, out: str) -> DataFrame:
    """All clean rows written so far."""
    return read_batches(spark, os.path.join(out, CLEAN), CLEAN_QUOTE).drop("batch_id")


def rejected_quotes_output(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine written so far."""
    return read_batches(spark, os.path.join(out, REJECTED), REJECTED_SCHEMA).drop("batch_id")


def stream_clean_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed raw quotes as a stream and return the clean rows."""
    root = new_work_path(spark, "stream_clean_quotes")
    query = start_clean_quotes(
        table_stream(spark, data_dir, "quotes_raw"), os.path.join(root, "out"), os.path.join(root, "checkpoint")
    )
    run_available(query)
    return clean_quotes_output(spark, os.path.join(root, "out"))
