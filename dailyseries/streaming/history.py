"""One current quote per symbol and trading day, while crawl pages land over weeks.

A crawl's page counts once every page before it has landed in a readable state; until
then it waits. All readable landings of a page count, and of several records for one day
the one that landed last stands. The order in which landings arrive changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dailyseries.operators.dedup import latest_per_key
from dailyseries.plans.cleaning import REASON, broken_rule, to_clean_quotes, with_parsed_fields
from dailyseries.session import new_work_path
from dailyseries.sources.pages import is_good, parse_payload, records
from dailyseries.sources.tables import CLEAN_QUOTE, PAGE_LANDINGS, QUOTE_FIELDS
from dailyseries.streaming.common import batch_path, read_batches, read_stream, run_available
from dailyseries.streaming.kept import KeptTables

CRAWLS, WAITING, HISTORY, REJECTED = "crawls", "waiting", "history", "rejected"
CRAWL_KEY = ["crawl_id", "symbol"]
CRAWL_SCHEMA = T.StructType([*(PAGE_LANDINGS[c] for c in CRAWL_KEY), T.StructField("next_page", T.IntegerType(), True)])
HISTORY_SCHEMA = T.StructType(
    [f for f in CLEAN_QUOTE.fields if f.name != "id"] + [PAGE_LANDINGS["landing_id"], PAGE_LANDINGS["fetched_at"]]
)
PLACED_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("place", T.IntegerType(), True)])
REJECTED_SCHEMA = T.StructType(
    [PAGE_LANDINGS[c] for c in ("landing_id", "crawl_id", "symbol", "page_index", "fetched_at")]
    + [T.StructField("place", T.IntegerType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in [*QUOTE_FIELDS, REASON]]
)


def history_tables(out: str) -> KeptTables:
    return KeptTables(
        out,
        {
            CRAWLS: (CRAWL_SCHEMA, CRAWL_KEY),
            WAITING: (PAGE_LANDINGS, CRAWL_KEY),
            HISTORY: (PLACED_SCHEMA, ["symbol", "date"]),
        },
    )


def next_pages(crawls: DataFrame, landings: DataFrame) -> DataFrame:
    """``crawls`` and those new in ``landings``, each with the first page that has no readable landing.

    ``landings`` are readable, and none is of a page before its crawl's ``next_page`` unless
    it landed again. A crawl has at most its history divided by the page size pages.
    """
    known = crawls.unionByName(landings.select(*CRAWL_KEY, F.lit(1).alias("next_page")))
    known = known.groupBy(*CRAWL_KEY).agg(F.max("next_page").alias("due"))
    pages = landings.select(*CRAWL_KEY, "page_index").distinct().join(known, CRAWL_KEY).where("page_index >= due")
    number = F.row_number().over(Window.partitionBy(*CRAWL_KEY).orderBy("page_index"))
    reached = pages.withColumn("number", number).where("page_index = due + number - 1").groupBy(*CRAWL_KEY).agg(
        F.max("page_index").alias("reached")
    )
    return known.join(reached, CRAWL_KEY, "left").select(
        *CRAWL_KEY, F.coalesce(F.col("reached") + 1, F.col("due")).alias("next_page")
    )


def history_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Bring the history up to date with one micro-batch of landings."""
    tables = history_tables(out)
    if tables.finished(batch.sparkSession, batch_id):
        return
    batch = batch.select(*PAGE_LANDINGS.fieldNames())
    readable = batch.where(is_good(parse_payload(F.col("payload"))))
    landings = tables.touched(WAITING, batch, batch_id).unionByName(readable).persist()
    crawls = next_pages(tables.touched(CRAWLS, batch, batch_id), landings).persist()
    due = F.col("page_index") < F.col("next_page")
    known = landings.join(crawls, CRAWL_KEY)
    found = known.where(due).select(
        "landing_id", *CRAWL_KEY, "page_index", "fetched_at", F.posexplode(records(parse_payload(F.col("payload")))).alias("place", "record")
    )
    found = found.select("*", *[F.col(f"record.{f}").alias(f) for f in QUOTE_FIELDS]).drop("record")
    judged = with_parsed_fields(found).withColumn(REASON, broken_rule()).persist()
    try:
        rejected = judged.where(F.col(REASON).isNotNull()).select(*REJECTED_SCHEMA.fieldNames())
        rejected.write.mode("overwrite").parquet(batch_path(os.path.join(out, REJECTED), batch_id))
        accepted = to_clean_quotes(judged.where(F.col(REASON).isNull()), "place", keep=["landing_id", "fetched_at", "place"])
        accepted = accepted.select(*PLACED_SCHEMA.fieldNames())
        latest = [F.col("fetched_at"), F.col("landing_id"), -F.col("place")]
        both = tables.touched(HISTORY, accepted, batch_id).unionByName(accepted)
        tables.replace(
            batch_id,
            {
                CRAWLS: crawls,
                WAITING: known.where(~due),
                HISTORY: latest_per_key(both, ["symbol", "date"], latest),
            },
        )
    finally:
        for table in (judged, crawls, landings):
            table.unpersist()


def start_quote_history(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow landed pages and keep the quote history under ``out`` current."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: history_batch(batch, batch_id, out)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def quote_history(spark: SparkSession, out: str) -> DataFrame:
    """The history after the last micro-batch."""
    return history_tables(out).current(spark, HISTORY).select(*HISTORY_SCHEMA.fieldNames())


def rejected_records(spark: SparkSession, out: str) -> DataFrame:
    """Records set aside so far, each with the rule it breaks."""
    return read_batches(spark, os.path.join(out, REJECTED), REJECTED_SCHEMA).drop("batch_id")


def stream_quote_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the landed pages as a stream and return the current history."""
    root = new_work_path(spark, "stream_quote_history")
    stream = read_stream(spark, os.path.join(data_dir, "page_landings.parque[t]"), PAGE_LANDINGS)
    out = os.path.join(root, "out")
    run_available(start_quote_history(stream, out, os.path.join(root, "checkpoint")))
    return quote_history(spark, out)
