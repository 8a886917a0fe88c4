"""Streaming load batches into the stored quotes.

Load lines may arrive in any grouping, but they apply in ``(batch_id, line_no)``
order. Every stored row therefore keeps the order key of the line it came from, and
a line replaces a row only if its own key is greater; rows of the base table rank
lowest. After each micro-batch the stored table is current, and only the buckets of
ids that the batch brought are written again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dailyseries.operators.dedup import latest_per_key
from dailyseries.operators.upsert import last_row_per_key
from dailyseries.plans.loads import coerce_quote_loads
from dailyseries.session import new_work_path
from dailyseries.sources.tables import QUOTES_STORE, read_table
from dailyseries.streaming.common import run_available, table_stream
from dailyseries.streaming.kept import KeptTables

STORE = "store"
ORDER = ["load_batch", "load_line"]
ORDERED_STORE = T.StructType(QUOTES_STORE.fields + [T.StructField(c, T.LongType(), True) for c in ORDER])


def stored_quotes(out: str) -> KeptTables:
    return KeptTables(out, {STORE: (ORDERED_STORE, ["id"])})


def apply_load_lines(batch: DataFrame, batch_id: int, base: DataFrame, out: str) -> None:
    """Upsert one micro-batch into the stored table, which starts as ``base``."""
    tables = stored_quotes(out)
    if tables.finished(batch.sparkSession, batch_id):
        return
    converted = coerce_quote_loads(batch, with_loaded_at=True).withColumnsRenamed(
        {"batch_id": "load_batch", "line_no": "load_line"}
    )
    order = [F.col(c) for c in ORDER]
    lines = last_row_per_key(converted, "id", order).select(*ORDERED_STORE.fieldNames())
    if batch_id == 0:
        stored = base.select(*QUOTES_STORE.fieldNames(), *[F.lit(None).cast("long").alias(c) for c in ORDER])
    else:
        stored = tables.touched(STORE, lines, batch_id)
    tables.replace(batch_id, {STORE: latest_per_key(stored.unionByName(lines), ["id"], order)})


def start_quote_loads_upsert(
    stream: DataFrame, base: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Apply load lines to the store as they arrive, starting from the ``base`` table."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: apply_load_lines(batch, batch_id, base, out)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_store(spark: SparkSession, out: str) -> DataFrame:
    """The stored table after the last micro-batch."""
    return stored_quotes(out).current(spark, STORE).select(*QUOTES_STORE.fieldNames())


def stream_quote_loads_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed load lines as a stream and return the current store."""
    root = new_work_path(spark, "stream_quote_loads_upsert")
    stream, base = table_stream(spark, data_dir, "quote_loads"), read_table(spark, data_dir, "quotes_store")
    out = os.path.join(root, "out")
    run_available(start_quote_loads_upsert(stream, base, out, os.path.join(root, "checkpoint")))
    return current_store(spark, out)
