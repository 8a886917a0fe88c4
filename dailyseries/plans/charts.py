"""Tables behind the trend charts, built from clean quotes.

Each is one row per clean quote, sorted for plotting. The chart drawing itself
is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.operators.windows import trailing_means
from dailyseries.plans.cleaning import CLEAN_QUOTES_SQL, clean_quotes
from dailyseries.sources.tables import read_table

MOVING_AVERAGE_WINDOWS = (50, 200)

# Reference SQL (DuckDB) for the yearly performance.
YEARLY_PERFORMANCE_SQL = f"""
WITH d AS (SELECT symbol, CAST(year(date) AS INT) AS year, date,
                  arg_min(adjusted_price, CAST(regexp_extract(id, '_(\\d+)$', 1) AS BIGINT)) AS price
           FROM ({CLEAN_QUOTES_SQL}) GROUP BY 1, 2, 3),
     p AS (SELECT *, max(price) OVER (PARTITION BY symbol, year ORDER BY date) AS peak FROM d),
     y AS (SELECT symbol, year, count(*) AS days, arg_min(price, date) AS first_price, arg_max(price, date) AS last_price,
                  max(CASE WHEN peak = 0 THEN 0.0 ELSE (peak - price) / peak * 100 END) AS max_fall_percent
           FROM p GROUP BY 1, 2)
SELECT symbol, year, days, first_price, last_price,
       CASE WHEN first_price <> 0 THEN (last_price - first_price) / first_price * 100 END AS return_percent, max_fall_percent
FROM y"""


def _position(id_col: str = "id"):
    # The landing position is the number after the last '_' of the id.
    return F.substring_index(F.col(id_col), "_", -1).cast("bigint")


def moving_averages(clean: DataFrame, windows=MOVING_AVERAGE_WINDOWS) -> DataFrame:
    """Trailing means of the close over ``n`` rows per symbol, for each ``n``.

    Rows are ordered by date, then landing position; two rows with one date
    both count. ``ma_<n>`` is NULL until ``n`` rows exist.
    """
    df = clean.select("id", "symbol", "date", "close_price", _position().alias("_pos"))
    order = [F.col("date"), F.col("_pos")]
    df = trailing_means(df, "close_price", windows, ["symbol"], order, "ma_")
    return df.drop("_pos").orderBy("symbol", "date", "id")


def price_volume_series(clean: DataFrame) -> DataFrame:
    """Daily close and matched volume in millions per symbol."""
    return clean.select(
        "id",
        "symbol",
        "date",
        "close_price",
        (F.col("matched_volume").cast("double") / F.lit(1e6)).alias("matched_volume_m"),
    ).orderBy("symbol", "date", "id")


def candles(clean: DataFrame) -> DataFrame:
    """Daily open, high, low and close with direction: up when close >= open."""
    direction = F.when(F.col("close_price") >= F.col("open_price"), F.lit("up")).otherwise(F.lit("down"))
    return clean.select(
        "id", "symbol", "date", "open_price", "high_price", "low_price", "close_price", direction.alias("direction")
    ).orderBy("symbol", "date", "id")


def yearly_performance(clean: DataFrame) -> DataFrame:
    """Return and deepest fall of the adjusted close per symbol and year, in percent.

    Of several rows for one day the first landed counts. A fall is measured from
    the highest price since the year's first day. The window holds one year's days.
    """
    first = F.min(F.struct(_position().alias("at"), F.col("adjusted_price").alias("price")))
    days = clean.groupBy("symbol", "date").agg(first["price"].alias("price"))
    days = days.withColumn("year", F.year("date"))
    peak = F.max("price").over(Window.partitionBy("symbol", "year").orderBy("date"))
    fall = F.coalesce(F.try_divide(peak - F.col("price"), peak) * 100, F.lit(0.0))
    years = days.withColumn("fall", fall).groupBy("symbol", "year").agg(
        F.count("*").alias("days"),
        F.min_by("price", "date").alias("first_price"),
        F.max_by("price", "date").alias("last_price"),
        F.max("fall").alias("max_fall_percent"),
    )
    gain = F.try_divide(F.col("last_price") - F.col("first_price"), "first_price") * 100
    return years.select(
        "symbol", "year", "days", "first_price", "last_price", gain.alias("return_percent"), "max_fall_percent"
    )


def trend_crossings(clean: DataFrame, margin: float = 1e-6) -> DataFrame:
    """Days on which a symbol's 50-row mean close crosses its 200-row mean, up or down.

    Means closer than ``margin`` take no side, so that rounding makes no signal.
    """
    apart = F.col("ma_50") - F.col("ma_200")
    side = F.when(apart >= margin, "up").when(apart <= -margin, "down")
    sided = moving_averages(clean).withColumn("signal", side).where("signal is not null")
    before = F.lag("signal").over(Window.partitionBy("symbol").orderBy("date", _position()))
    crossed = sided.withColumn("_before", before).where("signal != _before")
    return crossed.select("id", "symbol", "date", "signal", "close_price", "ma_50", "ma_200")


def daily_returns(clean: DataFrame) -> DataFrame:
    """(symbol, date, previous, gain): the adjusted close against that of the symbol's day before.

    Of several rows for one day the first landed counts. There is no return on a first day
    or after a price of 0. The window holds one row per day of a symbol.
    """
    first = F.min(F.struct(_position().alias("at"), F.col("adjusted_price").alias("price")))
    days = clean.groupBy("symbol", "date").agg(first["price"].alias("price"))
    by_day = Window.partitionBy("symbol").orderBy("date")
    gain = F.try_divide("price", F.lag("price").over(by_day)) - 1
    return days.select("symbol", "date", F.lag("date").over(by_day).alias("previous"), gain.alias("gain")).where("gain is not null")


def index_beta(clean: DataFrame, index: str = "VNX") -> DataFrame:
    """How strongly each symbol's daily returns follow the market index, per year.

    Returns are paired if both span the same two days. The index has one row per day, so
    Spark sends it to all tasks as long as it is small.
    """
    returns = daily_returns(clean)
    market = returns.where(F.col("symbol") == index).select("date", "previous", F.col("gain").alias("market"))
    pairs = returns.where(F.col("symbol") != index).join(market, ["date", "previous"])
    varies = {c: F.min(c) < F.max(c) for c in ("gain", "market")}
    sxy, sxx, syy = (f("gain", "market") for f in (F.regr_sxy, F.regr_sxx, F.regr_syy))
    return pairs.groupBy("symbol", F.year("date").alias("year")).agg(
        F.count("*").alias("days"),
        F.when(varies["market"], F.try_divide(sxy, sxx)).alias("beta"),
        F.when(varies["market"] & varies["gain"], F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))).alias("correlation"),
    )


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_quotes(read_table(spark, data_dir, "quotes_raw"))


def moving_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """50- and 200-row moving averages of the close per symbol."""
    return moving_averages(_clean(spark, data_dir))


def price_volume_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and matched volume series per symbol."""
    return price_volume_series(_clean(spark, data_dir))


def candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candlestick table per symbol."""
    return candles(_clean(spark, data_dir))


def yearly_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly return and deepest fall per symbol."""
    return yearly_performance(_clean(spark, data_dir))


def trend_crossings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend signals of every symbol."""
    return trend_crossings(_clean(spark, data_dir))


def index_beta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly beta and correlation of every symbol with the market index."""
    return index_beta(_clean(spark, data_dir))
