"""Loading clean-quote batches into the stored quote table.

Batches land as CSV text. Each line is converted as the loader converts it:
empty or NULL measures become 0, and a line with a measure that is not a
number, a NULL id or a day that is not a real ``yyyy-MM-dd`` date is skipped.
Converted lines are upserted into the store by id, applied in batch and line
order, the last line of an id winning.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.functions import decimal_number, integer_number, iso_date, nan_to_null
from dailyseries.operators.dedup import latest_per_key
from dailyseries.operators.upsert import last_row_per_key, upsert
from dailyseries.plans.duckdb_sql import integer, iso_day, num
from dailyseries.session import new_work_path
from dailyseries.sources.files import write_parquet
from dailyseries.sources.tables import QUOTES_STORE, STORE_MEASURES, read_table
from dailyseries.sources.versions import complete_versions, list_version, read_version, write_version

# The measures converted to numbers: every store measure but the change text.
NUMERIC_MEASURES = [m for m in STORE_MEASURES if m != "change"]
INTEGER_MEASURES = ["matched_volume", "agreed_volume"]
SKIP_REASON = "skip_reason"

# Reference SQL (DuckDB) for the conversion, the upsert and the current view.
def _converted_sql(m: str) -> str:
    parse = integer(m) if m in INTEGER_MEASURES else num(m)
    zero = "CAST(0 AS BIGINT)" if m in INTEGER_MEASURES else "0.0"
    return f"(CASE WHEN {m} IS NULL OR {m} = '' THEN {zero} ELSE {parse} END)"


_CONVERTED = ", ".join(
    f"{_converted_sql(m) if m in NUMERIC_MEASURES else m} AS {m}" for m in STORE_MEASURES
)
_TYPED_SQL = f"""
SELECT batch_id, line_no, id, symbol, {iso_day('date')} AS date, {_CONVERTED}, loaded_at FROM quote_loads"""
_ACCEPTED_SQL = f"""
SELECT * FROM ({_TYPED_SQL})
WHERE id IS NOT NULL AND date IS NOT NULL AND {" AND ".join(f"{m} IS NOT NULL" for m in NUMERIC_MEASURES)}"""

COERCE_QUOTE_LOADS_SQL = f"SELECT * EXCLUDE (loaded_at) FROM ({_ACCEPTED_SQL})"

LOAD_QUOTE_BATCHES_SQL = f"""
WITH w AS (SELECT * EXCLUDE (batch_id, line_no, rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, line_no DESC) AS rn
             FROM ({_ACCEPTED_SQL})) WHERE rn = 1)
SELECT * FROM quotes_store WHERE id NOT IN (SELECT id FROM w)
UNION ALL SELECT * FROM w"""

QUOTE_LOAD_LOG_SQL = f"""
WITH a AS (SELECT DISTINCT batch_id, id FROM ({_ACCEPTED_SQL})),
     n AS (SELECT id, min(batch_id) AS batch_id FROM a WHERE id NOT IN (SELECT id FROM quotes_store) GROUP BY 1),
     b AS (SELECT batch_id, count(*) AS lines FROM quote_loads GROUP BY 1),
     c AS (SELECT b.batch_id, lines,
                  (SELECT count(*) FROM ({_ACCEPTED_SQL}) x WHERE x.batch_id = b.batch_id) AS accepted,
                  (SELECT count(*) FROM n WHERE n.batch_id = b.batch_id) AS inserted,
                  (SELECT count(*) FROM a WHERE a.batch_id = b.batch_id) AS ids FROM b)
SELECT batch_id, accepted, lines - accepted AS skipped, inserted, ids - inserted AS replaced,
       CAST((SELECT count(*) FROM quotes_store) + sum(inserted) OVER (ORDER BY batch_id) AS BIGINT) AS stored_rows
FROM c"""

LATEST_STORED_QUOTE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC, id DESC) AS rn FROM quotes_store)
WHERE rn = 1"""


def _converted(name: str) -> Column:
    text = F.col(name)
    number = integer_number(text) if name in INTEGER_MEASURES else decimal_number(text)
    zero = F.lit(0).cast("bigint") if name in INTEGER_MEASURES else F.lit(0.0)
    return F.when(text.isNull() | (text == F.lit("")), zero).otherwise(number)


def with_skip_reason(loads: DataFrame) -> DataFrame:
    """Add typed columns and ``skip_reason`` (NULL for a line that converts)."""
    typed = loads.select(
        "batch_id",
        "line_no",
        "id",
        "symbol",
        F.col("date").alias("date_text"),
        iso_date("date").alias("date"),
        *[(_converted(m) if m in NUMERIC_MEASURES else F.col(m)).alias(m) for m in STORE_MEASURES],
        "loaded_at",
    )
    bad_number = reduce(lambda a, b: a | b, [F.col(m).isNull() for m in NUMERIC_MEASURES])
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("date").isNull(), F.lit("invalid_date"))
        .when(bad_number, F.lit("invalid_number"))
    )
    return typed.withColumn(SKIP_REASON, reason)


def coerce_quote_loads(loads: DataFrame, with_loaded_at: bool = False) -> DataFrame:
    """Typed rows of the lines that convert, keyed by (batch_id, line_no)."""
    cols = ["batch_id", "line_no", "id", "symbol", "date", *STORE_MEASURES]
    if with_loaded_at:
        cols.append("loaded_at")
    return with_skip_reason(loads).filter(F.col(SKIP_REASON).isNull()).select(*cols)


def skipped_quote_loads(loads: DataFrame) -> DataFrame:
    """Lines that do not convert, each with the first column that fails and its text."""
    failures = [("id", F.col("id").isNull()), ("date", iso_date("date").isNull())]
    failures += [(m, _converted(m).isNull()) for m in NUMERIC_MEASURES]
    first = F.coalesce(
        *[F.when(bad, F.struct(F.lit(c).alias("failed_column"), F.col(c).alias("failed_text"))) for c, bad in failures]
    )
    judged = loads.select("batch_id", "line_no", "id", "symbol", first.alias("_failed"))
    return judged.where("_failed is not null").select("batch_id", "line_no", "id", "symbol", "_failed.*")


def load_counts(loads: DataFrame) -> DataFrame:
    """Accepted and skipped line counts per batch."""
    judged = with_skip_reason(loads)
    return judged.groupBy("batch_id").agg(
        F.count_if(F.col(SKIP_REASON).isNull()).alias("accepted"),
        F.count_if(F.col(SKIP_REASON).isNotNull()).alias("skipped"),
    )


def load_quote_batches(store: DataFrame, loads: DataFrame) -> DataFrame:
    """The stored table after upserting every converted line.

    Ids compare exactly. The winner of each id is found with a partial
    aggregate, and the merge is an anti join on the unique id, so replaying
    the same batches changes nothing.
    """
    converted = coerce_quote_loads(loads, with_loaded_at=True)
    winners = last_row_per_key(converted, "id", [F.col("batch_id"), F.col("line_no")])
    store_cols = [f.name for f in QUOTES_STORE.fields]
    return upsert(store.select(*store_cols), winners.select(*store_cols), "id")


def quote_load_log(store: DataFrame, loads: DataFrame) -> DataFrame:
    """What each batch does to ``store`` when all apply in order.

    An id is inserted by the first batch that brings it, unless the store holds it
    already; every other id of a batch is replaced. The running row count is taken
    over one row per landed batch file.
    """
    ids = coerce_quote_loads(loads).select("batch_id", "id").distinct()
    new = ids.groupBy("id").agg(F.min("batch_id").alias("batch_id")).join(store.select("id"), "id", "left_anti")
    inserted = new.groupBy("batch_id").agg(F.count("*").alias("inserted"))
    brought = ids.groupBy("batch_id").agg(F.count("*").alias("ids"))
    log = load_counts(loads).join(brought, "batch_id", "left").join(inserted, "batch_id", "left")
    log = log.fillna(0, ["ids", "inserted"])
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = store.agg(F.count("*")).scalar()
    return log.select(
        "batch_id", "accepted", "skipped", "inserted", (F.col("ids") - F.col("inserted")).alias("replaced"),
        (before + F.sum("inserted").over(upto)).alias("stored_rows"),
    )


def apply_load_batches(
    landed_store: DataFrame, loads: DataFrame, out: str, version: str, previous: str | None = None
) -> DataFrame:
    """Upsert ``loads`` into the newest stored version under ``out``; return the load log.

    The first load starts from ``landed_store``; ``previous`` names another version to
    start from. The new table, the skipped lines and the log are written to
    ``store``, ``skipped`` and ``load_log`` under the new version's name before the
    version counts as complete, so a stop part-way leaves the earlier one in use.
    A version that is complete already stays as it is.
    """
    spark = loads.sparkSession
    if previous == version:
        raise ValueError("a store version cannot start from itself")
    log = os.path.join(out, "load_log", version)
    complete = complete_versions(spark, out)
    if version not in complete:
        start = previous or (complete[-1] if complete else None)
        store = read_version(spark, out, start, QUOTES_STORE) if start else landed_store
        write_version(load_quote_batches(store, loads), out, version)
        write_parquet(skipped_quote_loads(loads), os.path.join(out, "skipped", version))
        write_parquet(quote_load_log(store, loads), log)
        list_version(spark, out, version)
    return spark.read.parquet(log)


def latest_stored_quote(store: DataFrame) -> DataFrame:
    """Per symbol, the stored row with the latest date, then the greatest id."""
    cols = [f.name for f in QUOTES_STORE.fields]
    return latest_per_key(store, ["symbol"], [F.col("date"), F.col("id")]).select(*cols)


PRICES = ["close_price", "adjusted_price", "open_price", "high_price", "low_price"]


def audit_stored_quotes(store: DataFrame) -> DataFrame:
    """Stored rows whose values the cleaner would have rejected, once per fault.

    The loader checks no values and turns empty ones into 0. No comparison with NaN holds.
    """
    decimals = [*PRICES, "matched_value", "agreed_value"]
    number = {m: nan_to_null(m) for m in decimals} | {m: F.col(m) for m in INTEGER_MEASURES}
    close, high, low = number["close_price"], number["high_price"], number["low_price"]
    faults = {
        "zero_price": [number[m] == 0 for m in PRICES],
        "negative_value": [n < 0 for n in number.values()],
        "high_below_low": [high < low],
        "close_out_of_range": [close < low, close > high],
        "not_finite": [F.isnan(m) | (F.abs(m) == float("inf")) for m in decimals],
        "repeated_day": [F.col("ids") > 1],
    }
    days = store.groupBy("symbol", "date").agg(F.count("*").alias("ids"))
    found = F.array(*[F.when(F.greatest(*[F.coalesce(t, F.lit(False)) for t in [*tests, F.lit(False)]]), f) for f, tests in faults.items()])
    judged = store.join(days, ["symbol", "date"]).select("*", F.explode(F.array_compact(found)).alias("fault"))
    return judged.select("id", "fault", "symbol", "date", "close_price", "high_price", "low_price", "loaded_at")


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10000
) -> int:
    """Replace the content of a database table with ``df`` and return the row count.

    Spark writes each partition in batches of ``batch_size`` statements and
    commits per partition; ``truncate`` keeps the table definition on a rerun,
    so loading twice leaves the same rows.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("truncate", "true")
    count = df.count()
    df.write.jdbc(url, table, mode="overwrite", properties=props)
    return count


# Jobs over a data folder.


def coerce_quote_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of the landed load batches."""
    return coerce_quote_loads(read_table(spark, data_dir, "quote_loads"))


def skipped_quote_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landed load batches that the loader skips."""
    return skipped_quote_loads(read_table(spark, data_dir, "quote_loads"))


def load_quote_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored quote table after applying every landed batch."""
    return load_quote_batches(
        read_table(spark, data_dir, "quotes_store"), read_table(spark, data_dir, "quote_loads")
    )


def quote_load_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every landed batch to the stored quotes and log what each did."""
    store, loads = read_table(spark, data_dir, "quotes_store"), read_table(spark, data_dir, "quote_loads")
    return apply_load_batches(store, loads, new_work_path(spark, "quote_loads"), "first")


def latest_stored_quote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current price view: the latest stored quote per symbol."""
    return latest_stored_quote(read_table(spark, data_dir, "quotes_store"))


def audit_stored_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty values in the stored quotes after all waiting loads."""
    return audit_stored_quotes(load_quote_batches_job(spark, data_dir))
