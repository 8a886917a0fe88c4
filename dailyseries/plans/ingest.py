"""Quote ingest: flatten landed API pages, clean each crawl, upsert into the store.

A crawl walks a symbol's history page by page, newest days first, and should
end with an empty page. Flattening keeps a crawl's pages before its first page
that is not good (unreadable, empty, missing or out of sequence) and numbers the
records of the kept pages in crawl order. Each crawl is then cleaned as its own
input, and the clean rows are upserted into the stored quote table by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.functions import day_first_date
from dailyseries.operators.upsert import last_row_per_key, upsert
from dailyseries.plans.cleaning import REASON, to_clean_quotes, with_reject_reason
from dailyseries.sources.pages import (
    distinct_pages,
    is_good,
    is_proper_end,
    parse_payload,
    records,
)
from dailyseries.sources.tables import QUOTE_FIELDS, QUOTES_STORE, read_table


def crawl_pages(pages: DataFrame, frontier: DataFrame | None = None) -> DataFrame:
    """Page-level view: one row per crawl and page with what flattening decides.

    Adds ``parsed``, ``good``, ``kept`` (the page is before the crawl's first
    page that is not good, with no gap from page 1), ``first_bad`` (the page
    position where the crawl stops, NULL if none), ``n_records`` and
    ``records_before`` (records on earlier kept pages).

    The pages are partitioned by crawl once; deduplication and the per-crawl
    window both use that partitioning. A crawl has at most its history length
    divided by the page size pages, so a window partition stays small.

    ``frontier`` (crawl_id, next_page, records) tells how far crawls were flattened
    before; ``pages`` then holds their pages from ``next_page`` on.
    """
    deduped = distinct_pages(pages.repartition("crawl_id"))
    parsed = deduped.withColumn("parsed", parse_payload(F.col("payload")))
    if frontier is not None:
        parsed = parsed.join(frontier.select("crawl_id", "next_page", "records"), "crawl_id", "left")
    done = F.lit(0) if frontier is None else F.coalesce(F.col("next_page") - 1, F.lit(0))
    earlier = F.lit(0) if frontier is None else F.coalesce("records", F.lit(0))
    by_crawl = Window.partitionBy("crawl_id")
    ordered = by_crawl.orderBy("page_index")
    rn = F.row_number().over(ordered)
    staged = parsed.withColumn("good", is_good(F.col("parsed"))).withColumn("_rn", rn)
    failing = ~F.col("good") | (F.col("page_index") != F.col("_rn") + done)
    staged = staged.withColumn("first_bad", F.min(F.when(failing, F.col("_rn"))).over(by_crawl))
    kept = F.col("first_bad").isNull() | (F.col("_rn") < F.col("first_bad"))
    staged = staged.withColumn("kept", kept).withColumn(
        "n_records", F.when(F.col("kept"), F.size(records(F.col("parsed")))).otherwise(F.lit(0))
    )
    before = F.sum("n_records").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return staged.withColumn("records_before", (earlier + F.coalesce(before, F.lit(0))).cast("bigint"))


def flatten_pages(pages: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """Raw quote records of the kept pages, in crawl order.

    ``record_pos`` is the record's 0-based position in its crawl. With
    ``with_fetched_at`` the page's landing time is kept as ``fetched_at``.
    """
    return page_records(crawl_pages(pages), ["fetched_at"] if with_fetched_at else [])


def page_records(staged: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per record of the kept pages of :func:`crawl_pages`; ``extra`` page columns are carried."""
    kept = staged.filter("kept")
    exploded = kept.select(
        "crawl_id",
        "symbol",
        "page_index",
        "records_before",
        *extra,
        F.posexplode(records(F.col("parsed"))).alias("_pos", "_rec"),
    )
    return exploded.select(
        "crawl_id",
        "symbol",
        "page_index",
        (F.col("records_before") + F.col("_pos")).alias("record_pos"),
        *[F.col(f"_rec.{f}").alias(f) for f in QUOTE_FIELDS],
        *extra,
    )


def crawl_completeness(pages: DataFrame) -> DataFrame:
    """Per crawl: pages landed and kept, records, and whether it ended properly.

    A crawl ended cleanly when its first page that is not good exists, directly
    follows the kept pages, and is a readable empty page. Crawls that did not
    are the ones to redo.
    """
    landed = pages.groupBy("crawl_id").agg(
        F.countDistinct("page_index").alias("pages_landed"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    per_page = crawl_pages(pages)
    stop_page = (F.col("page_index") == F.col("first_bad")) & (F.col("_rn") == F.col("first_bad"))
    summary = per_page.groupBy("crawl_id").agg(
        F.first("symbol", ignorenulls=True).alias("symbol"),
        F.count_if(F.col("kept")).alias("pages_kept"),
        F.sum("n_records").cast("bigint").alias("records"),
        F.coalesce(
            F.max(F.when(stop_page, is_proper_end(F.col("parsed")))), F.lit(False)
        ).alias("ended_cleanly"),
    )
    return summary.join(landed, "crawl_id").select(
        "crawl_id",
        "symbol",
        "pages_landed",
        "pages_kept",
        "records",
        "ended_cleanly",
        "first_fetched_at",
        "last_fetched_at",
    )


def crawl_gaps(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """(symbol, missing_date): trading days within a symbol's crawls that no crawl delivered.

    A trading day is a day on which any symbol has a landed quote. A symbol's
    overlapping crawl spans are merged first, so a day is compared once however
    many crawls cover it; the window holds a row per day a crawl begins at most.
    Spans meet trading days by year, which keeps the join on equal keys.
    """
    named = flatten_pages(pages).select("crawl_id", "symbol", day_first_date("Ngay").alias("date"))
    named = named.filter("date is not null").distinct()
    spans = named.groupBy("crawl_id", "symbol").agg(F.min("date").alias("start"), F.max("date").alias("end"))
    spans = spans.groupBy("symbol", "start").agg(F.max("end").alias("end"))
    by_start = Window.partitionBy("symbol").orderBy("start")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    # What a span adds beyond all that began before it.
    spans = spans.withColumn("from", F.greatest("start", F.date_add(reached, 1))).filter("from <= end")
    years = F.explode(F.sequence(F.year("from"), F.year("end"))).alias("year")
    trading = raw.select(day_first_date("Ngay").alias("missing_date")).filter("missing_date is not null").distinct()
    trading = trading.withColumn("year", F.year("missing_date"))
    due = spans.select("symbol", "from", "end", years).join(trading, "year")
    due = due.filter(F.col("missing_date").between(F.col("from"), F.col("end"))).select("symbol", "missing_date")
    delivered = named.select("symbol", F.col("date").alias("missing_date"))
    return due.join(delivered, ["symbol", "missing_date"], "left_anti")


def clean_crawls(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with ``crawl_id``, ``record_pos`` and ``loaded_at``, rejected rows).

    Each crawl is cleaned as its own input, ``record_pos`` in place of the
    landing position, so ids are ``<yyyy-MM-dd>_<record_pos>``.
    """
    # (crawl_id, record_pos) is unique; as a struct it orders numerically.
    keyed = flat.withColumn("_key", F.struct("crawl_id", "record_pos"))
    judged = with_reject_reason(keyed, ["crawl_id"], "_key")
    accepted = judged.filter(F.col(REASON).isNull())
    clean = to_clean_quotes(accepted, "record_pos", keep=["crawl_id", "record_pos", "fetched_at"])
    clean = clean.withColumnRenamed("fetched_at", "loaded_at")
    rejected = judged.filter(F.col(REASON).isNotNull()).drop("_key")
    return clean, rejected


def upsert_clean_crawls(store: DataFrame, clean: DataFrame) -> DataFrame:
    """``store`` after upserting clean crawl rows in crawl_id order, then record_pos."""
    winners = last_row_per_key(clean, "id", [F.col("crawl_id"), F.col("record_pos")])
    store_cols = [f.name for f in QUOTES_STORE.fields]
    return upsert(store.select(*store_cols), winners.select(*store_cols), "id")


def land_clean_load_quotes(pages: DataFrame, store: DataFrame) -> DataFrame:
    """The stored quote table after upserting every crawl's clean rows.

    Clean rows apply in crawl_id order, then record_pos; the last row of an id
    wins and its ``loaded_at`` is its page's landing time. Stored rows not
    replaced keep their values. The result depends only on the inputs, so a
    rerun, or a run finished after a stop, gives the same table.
    """
    clean, _ = clean_crawls(flatten_pages(pages, with_fetched_at=True))
    return upsert_clean_crawls(store, clean)


# Jobs over a data folder.


def flatten_quote_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quote records flattened from the landed API pages."""
    return flatten_pages(read_table(spark, data_dir, "quote_pages"))


def crawl_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-crawl delivery report, to find crawls to redo."""
    return crawl_completeness(read_table(spark, data_dir, "quote_pages"))


def crawl_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days to crawl again, per symbol."""
    return crawl_gaps(read_table(spark, data_dir, "quote_pages"), read_table(spark, data_dir, "quotes_raw"))


def land_clean_load_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored quote table after ingesting every landed crawl."""
    return land_clean_load_quotes(
        read_table(spark, data_dir, "quote_pages"), read_table(spark, data_dir, "quotes_store")
    )
