"""Reports over the landed raw quotes.

The report jobs read raw records directly, repeats included, as the original
monthly, yearly and weekly jobs did: they parse what they need and skip what
does not parse, rather than going through the cleaner. Every report is keyed by
symbol, so one run covers all series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.functions import (
    change_parts,
    day_first_date,
    decimal_number,
    iso_week,
    iso_week_year,
    move_label,
    round_half_even,
)
from dailyseries.operators import (
    category_share,
    exact_mean,
    exact_sum,
    group_extremes,
    pair_extremes,
    rows_at_value,
)
from dailyseries.plans.duckdb_sql import day_first, num, pyround
from dailyseries.plans.duckdb_sql import exact_mean as sql_mean
from dailyseries.plans.duckdb_sql import exact_sum as sql_sum
from dailyseries.sources.tables import read_table

WEEK_YEARS = ("calendar", "iso")

# Reference SQL (DuckDB) for the reports below.
_PRICES = f"""SELECT symbol, {day_first('Ngay')} AS date, {num('GiaDongCua')} AS close FROM quotes_raw"""
_MOVE_NUMBER = r"CASE WHEN regexp_matches(ThayDoi, '^\s*[-+]?\d*\.?\d+') THEN TRY_CAST(regexp_extract(ThayDoi, '^\s*([-+]?\d*\.?\d+)', 1) AS DOUBLE) END"
_MOVE = f"CASE WHEN ({_MOVE_NUMBER}) > 0 THEN 'up' WHEN ({_MOVE_NUMBER}) < 0 THEN 'down' WHEN ({_MOVE_NUMBER}) = 0 THEN 'flat' END"
_CHANGE_RE = r"^([+-]?\d+(?:\.\d+)?)\(([+-]?\d+(?:\.\d+)?) %\)"

MONTHLY_AVG_CLOSE_SQL = f"""
SELECT symbol, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       {pyround(sql_mean('close'), 4)} AS avg_close
FROM ({_PRICES}) WHERE date IS NOT NULL AND close IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

YEARLY_CLOSE_EXTREMES_SQL = f"""
SELECT symbol, CAST(year(date) AS INT) AS year,
       {pyround('max(close)', 4)} AS max_close, {pyround('min(close)', 4)} AS min_close
FROM ({_PRICES}) WHERE date IS NOT NULL AND close IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""

YEARLY_CLOSE_EXTREME_DATES_SQL = f"""
WITH d AS (SELECT DISTINCT symbol, CAST(year(date) AS INT) AS year, date, close
           FROM ({_PRICES}) WHERE date IS NOT NULL AND close IS NOT NULL),
     e AS (SELECT symbol, year, max(close) AS hi, min(close) AS lo FROM d GROUP BY 1, 2)
SELECT h.symbol, h.year, h.date AS max_date, h.close AS max_close, l.date AS min_date, l.close AS min_close
FROM e JOIN d h ON h.symbol = e.symbol AND h.year = e.year AND h.close = e.hi
       JOIN d l ON l.symbol = e.symbol AND l.year = e.year AND l.close = e.lo
ORDER BY 1, 2, 3, 5"""

DAILY_MOVE_LABELS_SQL = f"SELECT source_pos, symbol, ThayDoi, {_MOVE} AS move FROM quotes_raw"

MOVE_SHARE_SQL = f"""
WITH m AS (SELECT symbol, {_MOVE} AS move FROM quotes_raw),
     c AS (SELECT symbol, move, count(*) AS n FROM m WHERE move IS NOT NULL GROUP BY 1, 2)
SELECT symbol, move, {pyround('n * 100.0 / sum(n) OVER (PARTITION BY symbol)', 2)} AS percent FROM c"""

PARSE_CHANGE_TEXT_SQL = f"""
SELECT source_pos, symbol, ThayDoi,
       CASE WHEN regexp_matches(ThayDoi, '{_CHANGE_RE}') THEN CAST(regexp_extract(ThayDoi, '{_CHANGE_RE}', 1) AS DOUBLE) ELSE 0.0 END AS change_value,
       CASE WHEN regexp_matches(ThayDoi, '{_CHANGE_RE}') THEN CAST(regexp_extract(ThayDoi, '{_CHANGE_RE}', 2) AS DOUBLE) ELSE 0.0 END AS change_percent
FROM quotes_raw"""


def _weekly_volume_sql(year: str) -> str:
    d = day_first("Ngay")
    return f"""
SELECT symbol, CAST({year.format(d=d)} AS INT) AS year, CAST(weekofyear({d}) AS INT) AS week,
       {sql_sum(num('KhoiLuongKhopLenh') + ' + ' + num('KLThoaThuan'))} AS total_volume
FROM quotes_raw GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""


WEEKLY_VOLUME_SQL = _weekly_volume_sql("year({d})")
WEEKLY_VOLUME_ISO_YEAR_SQL = _weekly_volume_sql("isoyear({d})")

SYMBOL_ROW_SHARE_SQL = f"""
SELECT symbol, count(*) AS rows,
       {pyround('count(*) * 100.0 / (SELECT count(*) FROM quotes_raw)', 2)} AS percent
FROM quotes_raw GROUP BY symbol"""

PREPARE_QUOTES_SQL = f"""
SELECT source_pos, symbol, Ngay, {day_first('Ngay')} AS date,
       CAST(year({day_first('Ngay')}) AS INT) AS year, CAST(month({day_first('Ngay')}) AS INT) AS month,
       CAST(weekofyear({day_first('Ngay')}) AS INT) AS week,
       {num('GiaDongCua')} AS close_price, {num('KhoiLuongKhopLenh')} AS matched_volume,
       {num('KLThoaThuan')} AS agreed_volume
FROM quotes_raw"""

REVISED_QUOTES_SQL = f"""
SELECT symbol, date, count(*) AS landings, count(DISTINCT close) AS closes,
       arg_min(close, source_pos) AS first_close, arg_max(close, source_pos) AS last_close
FROM (SELECT source_pos, symbol, {day_first('Ngay')} AS date, {num('GiaDongCua')} AS close FROM quotes_raw)
WHERE date IS NOT NULL AND close IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT close) > 1"""


def prices_by_day(raw: DataFrame, *keep: str) -> DataFrame:
    """``symbol, date, close`` for records with a real day and a numeric close."""
    return (
        raw.select("symbol", day_first_date("Ngay").alias("date"), decimal_number("GiaDongCua").alias("close"), *keep)
        .filter(F.col("date").isNotNull() & F.col("close").isNotNull())
    )


def monthly_avg_close(raw: DataFrame) -> DataFrame:
    """Mean close per symbol, year and month, to 4 places, sorted."""
    prices = prices_by_day(raw)
    return (
        prices.groupBy("symbol", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(exact_mean("close").alias("avg_close"))
        .withColumn("avg_close", round_half_even("avg_close", 4))
        .orderBy("symbol", "year", "month")
    )


def yearly_close_extremes(raw: DataFrame) -> DataFrame:
    """Highest and lowest close per symbol and year, to 4 places, sorted."""
    prices = prices_by_day(raw).withColumn("year", F.year("date"))
    return (
        group_extremes(prices, ["symbol", "year"], "close", "close", "max_close", "min_close")
        .select(
            "symbol",
            "year",
            round_half_even("max_close", 4).alias("max_close"),
            round_half_even("min_close", 4).alias("min_close"),
        )
        .orderBy("symbol", "year")
    )


def yearly_close_extreme_dates(raw: DataFrame) -> DataFrame:
    """Days of each year's highest and lowest close, every tied day kept.

    Repeated records of a day are merged first: the distinct (date, close)
    pairs per year are far fewer than the landed rows, and a partial
    aggregate removes repeats before any shuffle. A year with m high days and
    n low days gives m x n rows.
    """
    days = (
        prices_by_day(raw)
        .select("symbol", F.year("date").alias("year"), "date", "close")
        .distinct()
    )
    keys = ["symbol", "year"]
    ext = group_extremes(days, keys, "close", "close", "max_close", "min_close")
    highs = rows_at_value(days, ext.select(*keys, F.col("max_close").alias("close")), keys, "close")
    lows = rows_at_value(days, ext.select(*keys, F.col("min_close").alias("close")), keys, "close")
    return (
        pair_extremes(
            highs.select(*keys, F.col("date").alias("max_date"), F.col("close").alias("max_close")),
            lows.select(*keys, F.col("date").alias("min_date"), F.col("close").alias("min_close")),
            keys,
        )
        .select("symbol", "year", "max_date", "max_close", "min_date", "min_close")
        .orderBy("symbol", "year", "max_date", "min_date")
    )


def revised_quotes(raw: DataFrame) -> DataFrame:
    """Days whose landed records hold different closes, with the first and last landed.

    Records are reduced to one row per day and close before days are compared, so
    a series that lands many times is mostly merged before any shuffle.
    """
    at = F.struct("source_pos", "close")
    by_close = prices_by_day(raw, "source_pos").groupBy("symbol", "date", "close")
    by_close = by_close.agg(F.count("*").alias("rows"), F.min(at).alias("first"), F.max(at).alias("last"))
    days = by_close.groupBy("symbol", "date").agg(
        F.sum("rows").alias("landings"),
        F.count("*").alias("closes"),
        F.min("first")["close"].alias("first_close"),
        F.max("last")["close"].alias("last_close"),
    )
    return days.filter("closes > 1")


def daily_move_labels(raw: DataFrame) -> DataFrame:
    """Each raw row with its move: up, down or flat from the change text's sign."""
    return raw.select("source_pos", "symbol", "ThayDoi", move_label("ThayDoi").alias("move"))


def move_share(raw: DataFrame) -> DataFrame:
    """Percent of up, down and flat days per symbol; rows without a move left out."""
    labelled = raw.select("symbol", move_label("ThayDoi").alias("move"))
    return category_share(labelled, "move", ["symbol"]).select("symbol", "move", "percent")


def share_chart(stored: DataFrame) -> DataFrame:
    """(symbol, move, percent) of a stored dataset with ``symbol`` and ``move``, for the share chart.

    Percentages it holds already, under any spelling of ``percent``, are used as they are.
    Otherwise its rows are counted, those without a move as a category of their own.
    """
    own = next((c for c in stored.columns if c.lower() == "percent"), None)
    shares = stored if own else category_share(stored, "move", ["symbol"], with_null=True)
    return shares.select("symbol", "move", F.col(own or "percent").alias("percent"))


def parse_change_text(raw: DataFrame) -> DataFrame:
    """Each raw row with its change text split into value and percent."""
    value, percent = change_parts("ThayDoi")
    return raw.select(
        "source_pos", "symbol", "ThayDoi", value.alias("change_value"), percent.alias("change_percent")
    )


def weekly_volume(raw: DataFrame, week_year: str = "calendar") -> DataFrame:
    """Matched plus negotiated volume per symbol, year and ISO week, sorted.

    ``week_year="calendar"`` pairs the calendar year with the ISO week, so
    2024-12-30 falls in (2024, 1); ``"iso"`` uses the ISO week-numbering year.
    A row missing either volume adds nothing; rows without a real day form the
    NULL year and week.
    """
    if week_year not in WEEK_YEARS:
        raise ValueError(f"week_year must be one of {WEEK_YEARS}")
    date = day_first_date("Ngay")
    year = F.year(date) if week_year == "calendar" else iso_week_year(date)
    volume = decimal_number("KhoiLuongKhopLenh") + decimal_number("KLThoaThuan")
    return (
        raw.select("symbol", year.alias("year"), iso_week(date).alias("week"), volume.alias("volume"))
        .groupBy("symbol", "year", "week")
        .agg(exact_sum("volume").alias("total_volume"))
        .orderBy("symbol", "year", "week")
    )


def symbol_row_share(raw: DataFrame) -> DataFrame:
    """Rows and percent of all rows per symbol."""
    named = raw.where("symbol is not null").select("symbol")
    total = named.agg(F.count("*")).scalar()
    counts = named.groupBy("symbol").agg(F.count("*").alias("rows"))
    percent = F.try_divide(F.col("rows") * F.lit(100.0), total.cast("double"))
    return counts.select("symbol", "rows", round_half_even(percent, 2).alias("percent"))


def prepare_quotes(raw: DataFrame) -> DataFrame:
    """Raw quotes with parsed day, calendar parts and numeric close and volumes.

    Nothing is rejected: unparsable values become NULL. This is the table the
    search page filters.
    """
    date = day_first_date("Ngay")
    return raw.select(
        "source_pos",
        "symbol",
        "Ngay",
        date.alias("date"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        iso_week(date).alias("week"),
        decimal_number("GiaDongCua").alias("close_price"),
        decimal_number("KhoiLuongKhopLenh").alias("matched_volume"),
        decimal_number("KLThoaThuan").alias("agreed_volume"),
    )


def search_by_text(df: DataFrame, column: str, exact: str = "", contains: str = "") -> DataFrame:
    """Rows whose ``column`` equals ``exact`` and contains ``contains``, newest first.

    An empty parameter applies no filter. Matching is literal and
    case-sensitive; a NULL text never matches a non-empty filter.
    """
    if exact:
        df = df.filter(F.col(column) == F.lit(exact))
    if contains:
        df = df.filter(F.col(column).contains(F.lit(contains)))
    return df.orderBy(F.col("date").desc_nulls_last())


# Jobs over a data folder.


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes_raw")


def monthly_avg_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean close per symbol from the landed raw quotes."""
    return monthly_avg_close(_raw(spark, data_dir))


def yearly_close_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly highest and lowest close per symbol."""
    return yearly_close_extremes(_raw(spark, data_dir))


def yearly_close_extreme_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of each year's highest and lowest close per symbol."""
    return yearly_close_extreme_dates(_raw(spark, data_dir))


def revised_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose close changed between landings."""
    return revised_quotes(_raw(spark, data_dir))


def daily_move_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move label of every raw quote row."""
    return daily_move_labels(_raw(spark, data_dir))


def move_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of up, down and flat days per symbol."""
    return move_share(_raw(spark, data_dir))


def parse_change_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change value and percent of every raw quote row."""
    return parse_change_text(_raw(spark, data_dir))


def weekly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly traded volume per symbol, calendar year with ISO week."""
    return weekly_volume(_raw(spark, data_dir), "calendar")


def weekly_volume_iso_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly traded volume per symbol, ISO week-numbering year."""
    return weekly_volume(_raw(spark, data_dir), "iso")


def symbol_row_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows per symbol and their share of all rows."""
    return symbol_row_share(_raw(spark, data_dir))


def prepare_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's typed view of the raw quotes."""
    return prepare_quotes(_raw(spark, data_dir))


def search_quotes_by_date_job(
    spark: SparkSession, data_dir: str, exact: str = "", contains: str = "06/2019"
) -> DataFrame:
    """Raw quotes whose day text matches, newest first (default: June 2019)."""
    return search_by_text(prepare_quotes(_raw(spark, data_dir)), "Ngay", exact, contains)
