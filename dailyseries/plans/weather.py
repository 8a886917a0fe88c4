"""Cleaning and reports over landed daily station weather.

The cleaner removes no row: it drops the unused measures, imputes one missing
temperature from the other two, and sets missing rain and wind to 0. Reports
read the cleaned rows, repeats included, keyed by station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.functions import (
    iso_date,
    iso_date_or_midnight,
    iso_week,
    iso_week_year,
    nan_to_null,
    rain_class,
    round_half_even,
)
from dailyseries.operators import (
    category_share,
    exact_mean,
    exact_sum,
    group_extremes,
    latest_per_key,
    pairwise_correlation,
)
from dailyseries.operators.sums import DECIMAL_TYPE
from dailyseries.plans.duckdb_sql import as_decimal, iso_day, nan_null, pyround
from dailyseries.plans.duckdb_sql import exact_mean as sql_mean
from dailyseries.plans.duckdb_sql import exact_sum as sql_sum
from dailyseries.plans.quotes import WEEK_YEARS, search_by_text
from dailyseries.session import new_work_path
from dailyseries.sources.files import write_parquet
from dailyseries.sources.tables import WEATHER_MEASURES, WEATHER_UNUSED, read_table

# Range the weather fetch selects, inclusive.
FETCH_START, FETCH_END = "2010-01-01", "2025-10-15"

# Reference SQL (DuckDB) for the weather reports.
_N = {m: nan_null(m) for m in WEATHER_MEASURES}
CLEAN_WEATHER_SQL = f"""
SELECT station, time,
  coalesce({_N['tavg']}, CASE WHEN {_N['tmin']} IS NOT NULL AND {_N['tmax']} IS NOT NULL THEN {pyround(f"({_N['tmin']} + {_N['tmax']}) / 2", 1)} END) AS tavg,
  coalesce({_N['tmin']}, CASE WHEN {_N['tavg']} IS NOT NULL AND {_N['tmax']} IS NOT NULL THEN {pyround(f"{_N['tavg']} * 2 - {_N['tmax']}", 1)} END) AS tmin,
  coalesce({_N['tmax']}, CASE WHEN {_N['tavg']} IS NOT NULL AND {_N['tmin']} IS NOT NULL THEN {pyround(f"{_N['tavg']} * 2 - {_N['tmin']}", 1)} END) AS tmax,
  coalesce({_N['prcp']}, 0.0) AS prcp, coalesce({_N['wspd']}, 0.0) AS wspd
FROM weather_raw"""
_CLEAN = f"({CLEAN_WEATHER_SQL})"
_RAIN = "CASE WHEN {p} = 0 THEN 'No rain' WHEN {p} < 10 THEN 'Light' WHEN {p} < 50 THEN 'Moderate' WHEN {p} >= 50 THEN 'Heavy' END"

DAILY_RAIN_CLASS_SQL = f"""
SELECT station, time, {_N['prcp']} AS prcp, {_RAIN.format(p=_N['prcp'])} AS rain_class FROM weather_raw"""

MONTHLY_TEMPERATURE_SQL = f"""
SELECT station, CAST(year({iso_day('time')}) AS INT) AS year, CAST(month({iso_day('time')}) AS INT) AS month,
       {pyround(sql_mean('tavg'), 2)} AS avg_tavg, {pyround(sql_mean('tmax'), 2)} AS avg_tmax,
       {pyround(sql_mean('tmin'), 2)} AS avg_tmin
FROM {_CLEAN} WHERE tavg IS NOT NULL AND tmax IS NOT NULL AND tmin IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

RAIN_SHARE_SQL = f"""
WITH c AS (SELECT station, {_RAIN.format(p='prcp')} AS rain_class, count(*) AS days FROM {_CLEAN} GROUP BY 1, 2)
SELECT station, rain_class, days, {pyround('days * 100.0 / sum(days) OVER (PARTITION BY station)', 2)} AS percent
FROM c WHERE rain_class IS NOT NULL"""


def _weekly_rainfall_sql(year: str) -> str:
    d = iso_day("time")
    return f"""
SELECT station, CAST({year.format(d=d)} AS INT) AS year, CAST(weekofyear({d}) AS INT) AS week,
       {sql_sum('prcp')} AS sum_prcp
FROM {_CLEAN} GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""


WEEKLY_RAINFALL_SQL = _weekly_rainfall_sql("year({d})")
WEEKLY_RAINFALL_ISO_YEAR_SQL = _weekly_rainfall_sql("isoyear({d})")

YEARLY_TEMPERATURE_EXTREMES_SQL = f"""
SELECT station, CAST(year({iso_day('time')}) AS INT) AS year, max(tmax) AS max_tmax, min(tmin) AS min_tmin
FROM {_CLEAN} GROUP BY 1, 2"""

YEARLY_TEMPERATURE_EXTREME_DATES_SQL = f"""
WITH d AS (SELECT station, {iso_day('time')} AS date, CAST(year({iso_day('time')}) AS INT) AS year, tmax, tmin FROM {_CLEAN}),
     e AS (SELECT station, year, max(tmax) AS hot, min(tmin) AS cold FROM d WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT e.station, e.year, h.date AS hot_date, h.tmax, c.date AS cold_date, c.tmin
FROM e JOIN d h ON h.station = e.station AND h.year = e.year AND h.tmax = e.hot
       JOIN d c ON c.station = e.station AND c.year = e.year AND c.tmin = e.cold
ORDER BY 1, 2, 3, 5"""

MONTHLY_CLIMATOLOGY_SQL = f"""
SELECT station, CAST(month({iso_day('time', True)}) AS INT) AS month, {sql_mean('tavg')} AS avg_tavg,
       {sql_sum('prcp')} AS total_prcp, {sql_mean('wspd')} AS avg_wspd
FROM {_CLEAN} WHERE {iso_day('time', True)} IS NOT NULL GROUP BY 1, 2"""

QUARTERLY_RAIN_SHARE_SQL = f"""
WITH q AS (SELECT station, CAST(quarter({iso_day('time', True)}) AS INT) AS quarter,
                  sum({as_decimal('prcp')}) AS dec
           FROM {_CLEAN} WHERE {iso_day('time', True)} IS NOT NULL GROUP BY 1, 2)
SELECT station, quarter, CAST(CAST(dec AS VARCHAR) AS DOUBLE) AS total_prcp,
       CASE WHEN sum(dec) OVER (PARTITION BY station) <> 0 THEN
         {pyround("CAST(CAST(dec AS VARCHAR) AS DOUBLE) * 100.0 / CAST(CAST(sum(dec) OVER (PARTITION BY station) AS VARCHAR) AS DOUBLE)", 1)} END AS percent
FROM q"""

TEMPERATURE_BAND_SQL = f"""
SELECT station, {iso_day('time', True)} AS date, tmin, tavg, tmax
FROM {_CLEAN} WHERE {iso_day('time', True)} IS NOT NULL ORDER BY 1, 2"""

TEMPERATURE_RAIN_PAIRS_SQL = f"""
SELECT station, {iso_day('time', True)} AS date, tavg, prcp
FROM {_CLEAN} WHERE {iso_day('time', True)} IS NOT NULL AND tavg IS NOT NULL AND prcp IS NOT NULL"""

PREPARE_WEATHER_SQL = f"""
SELECT station, time, {iso_day('time')} AS date, CAST(year({iso_day('time')}) AS INT) AS year,
       CAST(month({iso_day('time')}) AS INT) AS month, CAST(weekofyear({iso_day('time')}) AS INT) AS week,
       {_N['tavg']} AS tavg, {_N['tmin']} AS tmin, {_N['tmax']} AS tmax, {_N['prcp']} AS prcp, {_N['wspd']} AS wspd
FROM weather_raw"""

WEATHER_BY_STATION_LIST_SQL = f"""
SELECT * FROM weather_raw
WHERE station IN (SELECT station FROM stations WHERE country = 'VN')
  AND {iso_day('time')} BETWEEN DATE '{FETCH_START}' AND DATE '{FETCH_END}'"""

WEATHER_LATEST_REVISION_SQL = f"""
SELECT station, date, time, tavg, tmin, tmax, prcp, wspd, snow, wdir, wpgt, tsun, pres, fetched_at FROM (
  SELECT *, {iso_day('time', True)} AS date, row_number() OVER (
    PARTITION BY station, {iso_day('time', True)}
    ORDER BY fetched_at DESC, time DESC,
      {", ".join(nan_null(m) + " DESC NULLS LAST" for m in WEATHER_MEASURES + WEATHER_UNUSED)}) AS rn
  FROM weather_raw WHERE {iso_day('time', True)} IS NOT NULL)
WHERE rn = 1"""

WEATHER_MONTHLY_ANOMALY_SQL = f"""
WITH d AS (SELECT station, {iso_day('time', True)} AS date, tavg FROM {_CLEAN} WHERE tavg IS NOT NULL),
     m AS (SELECT station, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, {sql_mean('tavg')} AS avg_tavg
           FROM d WHERE date IS NOT NULL GROUP BY 1, 2, 3),
     n AS (SELECT station, month(date) AS month, {sql_mean('tavg')} AS normal_tavg
           FROM d WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT m.station, year, m.month, avg_tavg, normal_tavg, {pyround('avg_tavg - normal_tavg', 10)} AS anomaly
FROM m JOIN n ON m.station = n.station AND m.month = n.month"""

STATION_COVERAGE_SQL = f"""
WITH d AS (SELECT DISTINCT station, {iso_day('time', True)} AS date FROM weather_raw),
     p AS (SELECT station, daily_start AS lo, coalesce(daily_end, DATE '{FETCH_END}') AS hi FROM stations),
     c AS (SELECT p.station, min(date) AS first_day, max(date) AS last_day,
                  count(CASE WHEN date BETWEEN lo AND hi THEN 1 END) AS days_present,
                  greatest(any_value(date_diff('day', lo, hi)) + 1, 0) AS days_expected
           FROM p LEFT JOIN d ON p.station = d.station GROUP BY 1)
SELECT *, CASE WHEN days_expected > 0 THEN days_present / days_expected END AS share FROM c"""


YEAR = "year"  # folders of weather stored by year


def _filled(c: str) -> Column:
    return F.col(c).isNotNull()


def clean_weather(raw: DataFrame) -> DataFrame:
    """Clean rows: ``station, time, tavg, tmin, tmax, prcp, wspd``, one per input row.

    NaN counts as missing. In order: a missing tavg becomes (tmin + tmax) / 2,
    a missing tmin 2 * tavg - tmax, a missing tmax 2 * tavg - tmin, each only
    when the other two are present and each rounded to 1 place as Python's
    ``round`` does. A row missing two or more temperatures keeps its gaps.
    Missing prcp and wspd become 0; negative rainfall stays. Cleaning twice
    changes nothing. Every step is a per-row expression, so there is no
    shuffle.
    """
    df = raw.select("station", "time", *[nan_to_null(m).alias(m) for m in WEATHER_MEASURES])
    # Imputing in that order only ever fills a row missing exactly one
    # temperature, and then from the two present ones, so all three fills can
    # be computed from the original values in one projection.
    tavg, tmin, tmax = F.col("tavg"), F.col("tmin"), F.col("tmax")
    df = df.select(
        "station",
        "time",
        F.coalesce(tavg, F.when(_filled("tmin") & _filled("tmax"), round_half_even((tmin + tmax) / 2, 1))).alias("tavg"),
        F.coalesce(tmin, F.when(_filled("tavg") & _filled("tmax"), round_half_even(tavg * 2 - tmax, 1))).alias("tmin"),
        F.coalesce(tmax, F.when(_filled("tavg") & _filled("tmin"), round_half_even(tavg * 2 - tmin, 1))).alias("tmax"),
        "prcp",
        "wspd",
    )
    return df.fillna(0.0, subset=["prcp", "wspd"])


def prepare_weather(raw: DataFrame) -> DataFrame:
    """Raw weather with parsed day and calendar parts, NaN as NULL, nothing imputed."""
    date = iso_date("time")
    return raw.select(
        "station",
        "time",
        date.alias("date"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        iso_week(date).alias("week"),
        *[nan_to_null(m).alias(m) for m in WEATHER_MEASURES],
    )


def daily_rain_class(raw: DataFrame) -> DataFrame:
    """Each raw row with its rain class; missing rainfall stays unclassified."""
    prcp = nan_to_null("prcp")
    return raw.select("station", "time", prcp.alias("prcp"), rain_class(prcp).alias("rain_class"))


def monthly_temperature(clean: DataFrame) -> DataFrame:
    """Means of tavg, tmax and tmin per station, year and month, to 2 places.

    Only rows with all three temperatures count. Rows whose time is not a bare
    ISO day form the NULL year and month.
    """
    date = iso_date("time")
    complete = clean.filter(_filled("tavg") & _filled("tmax") & _filled("tmin"))
    return (
        complete.groupBy("station", F.year(date).alias("year"), F.month(date).alias("month"))
        .agg(*[exact_mean(c).alias(f"avg_{c}") for c in ("tavg", "tmax", "tmin")])
        .select(
            "station",
            "year",
            "month",
            *[round_half_even(f"avg_{c}", 2).alias(f"avg_{c}") for c in ("tavg", "tmax", "tmin")],
        )
        .orderBy("station", "year", "month")
    )


def rain_share(clean: DataFrame) -> DataFrame:
    """Days and percent of days per station and rain class, to 2 places."""
    labelled = clean.select("station", rain_class("prcp").alias("rain_class"))
    return category_share(labelled, "rain_class", ["station"], count_name="days").select(
        "station", "rain_class", "days", "percent"
    )


def weekly_rainfall(clean: DataFrame, week_year: str = "calendar") -> DataFrame:
    """Rainfall sum per station, year and ISO week, sorted.

    ``week_year`` is as in :func:`dailyseries.plans.quotes.weekly_volume`.
    Rows whose time is not a bare ISO day form the NULL year and week.
    """
    if week_year not in WEEK_YEARS:
        raise ValueError(f"week_year must be one of {WEEK_YEARS}")
    date = iso_date("time")
    year = F.year(date) if week_year == "calendar" else iso_week_year(date)
    return (
        clean.groupBy("station", year.alias("year"), iso_week(date).alias("week"))
        .agg(exact_sum("prcp").alias("sum_prcp"))
        .orderBy("station", "year", "week")
    )


def yearly_temperature_extremes(clean: DataFrame) -> DataFrame:
    """Highest tmax and lowest tmin per station and year, NULL year included."""
    dated = clean.withColumn("year", F.year(iso_date("time")))
    return group_extremes(dated, ["station", "year"], "tmax", "tmin", "max_tmax", "min_tmin")


def yearly_temperature_extreme_dates(clean: DataFrame) -> DataFrame:
    """Each year's hottest and coldest rows per station, ties and repeats kept.

    m hot rows and n cold rows give m x n rows. One pass over the rows counts them per
    day and temperature; all that follows works on those days, of which a year has few.
    """
    keys, date = ["station", "year"], iso_date("time")
    # Heat is the negative of cold, so that the greatest value is the extreme of both.
    sides = F.array(
        F.struct(F.lit("hot").alias("side"), F.col("tmax").alias("value"), F.col("tmax").alias("degree")),
        F.struct(F.lit("cold").alias("side"), F.col("tmin").alias("value"), (-F.col("tmin")).alias("degree")),
    )
    rows = clean.select("station", F.year(date).alias("year"), date.alias("date"), F.inline(sides))
    days = rows.where("year is not null and value is not null").groupBy(*keys, "side", "date", "value", "degree")
    days = days.agg(F.count("*").cast("int").alias("times"))
    top = F.max("degree").over(Window.partitionBy(*keys, "side"))
    days = days.withColumn("top", top).where("degree = top")

    def ends(side: str) -> Column:
        repeated = F.array_repeat(F.struct("date", "value"), F.col("times"))
        return F.flatten(F.collect_list(F.when(F.col("side") == side, repeated))).alias(side)

    both = days.groupBy(*keys).agg(ends("hot"), ends("cold"))
    both = both.select(*keys, "cold", F.inline("hot").alias("hot_date", "tmax"))
    both = both.select(*keys, "hot_date", "tmax", F.inline("cold").alias("cold_date", "tmin"))
    return both.orderBy("station", "year", "hot_date", "cold_date")


def _dated(clean: DataFrame) -> DataFrame:
    """Rows whose time names a day (a midnight time allowed), with ``date``."""
    return clean.withColumn("date", iso_date_or_midnight("time")).filter(F.col("date").isNotNull())


def monthly_climatology(clean: DataFrame) -> DataFrame:
    """Mean tavg, total prcp and mean wspd per station and month, all years pooled."""
    return _dated(clean).groupBy("station", F.month("date").alias("month")).agg(
        exact_mean("tavg").alias("avg_tavg"),
        exact_sum("prcp").alias("total_prcp"),
        exact_mean("wspd").alias("avg_wspd"),
    )


def weather_monthly_anomaly(clean: DataFrame) -> DataFrame:
    """Each station month's mean tavg against the station's mean for that month, all years pooled.

    Both means come from one pass over the rows; the window holds a row per year.
    """
    dated = _dated(clean).filter(_filled("tavg"))
    dated = dated.select("station", F.year("date").alias("year"), F.month("date").alias("month"), "tavg")
    sets = [["station", "month", "year"], ["station", "month"]]
    means = dated.groupingSets(sets, "station", "month", "year").agg(
        exact_mean("tavg").alias("avg_tavg"), F.grouping("year").alias("pooled")
    )
    normal = F.max(F.when(F.col("pooled") == 1, F.col("avg_tavg"))).over(Window.partitionBy("station", "month"))
    months = means.withColumn("normal_tavg", normal).filter("pooled = 0")
    anomaly = round_half_even(F.col("avg_tavg") - F.col("normal_tavg"), 10)
    return months.select("station", "year", "month", "avg_tavg", "normal_tavg", anomaly.alias("anomaly"))


def station_coverage(raw: DataFrame, stations: DataFrame, until: str = FETCH_END) -> DataFrame:
    """First and last observed day of each listed station, and the share of its period observed.

    The period runs from daily_start to daily_end; a station still reporting is
    expected up to ``until``. Stations without observations are listed too.
    """
    days = raw.select("station", iso_date_or_midnight("time").alias("date")).filter("date is not null").distinct()
    end = F.coalesce("daily_end", F.to_date(F.lit(until)))
    listed = stations.select("station", F.col("daily_start").alias("start"), end.alias("end"))
    observed = listed.join(days, "station", "left").groupBy("station", "start", "end").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count_if(F.col("date").between(F.col("start"), F.col("end"))).alias("days_present"),
    )
    expected = F.greatest(F.date_diff("end", "start") + 1, F.lit(0)).cast("bigint")
    return observed.withColumn("days_expected", expected).select(
        "station", "first_day", "last_day", "days_present", "days_expected",
        F.try_divide(F.col("days_present").cast("double"), "days_expected").alias("share"),
    )


def quarterly_rain_share(clean: DataFrame) -> DataFrame:
    """Rainfall per station and quarter over all years, and its percent of the station's total.

    Quarter sums are exact decimals, and so is the station total taken over
    them, unless a value is too large for that; the percent is rounded to 1 place and NULL when the total is 0.
    """
    exact = F.col("prcp").try_cast(DECIMAL_TYPE)
    quarters = _dated(clean).groupBy("station", F.quarter("date").alias("quarter")).agg(
        F.try_sum(exact).alias("_dec"),
        exact_sum("prcp").alias("_total"),
        F.count_if(F.col("prcp").isNotNull() & exact.isNull()).alias("_large"),
    )
    station = Window.partitionBy("station")
    station_total = F.when(
        F.sum("_large").over(station) == 0, F.try_sum("_dec").over(station).cast("string").cast("double")
    )
    station_total = F.coalesce(station_total, F.sum("_total").over(station))
    total = F.col("_total")
    return quarters.select(
        "station",
        "quarter",
        total.alias("total_prcp"),
        round_half_even(F.try_divide(total * F.lit(100.0), station_total), 1).alias("percent"),
    )


def weather_correlation_matrix(clean: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of the five measures per station, long form."""
    return pairwise_correlation(clean, WEATHER_MEASURES, ["station"])


def temperature_band(clean: DataFrame) -> DataFrame:
    """Daily tmin-to-tmax band with tavg per station, sorted by station and date."""
    return _dated(clean).select("station", "date", "tmin", "tavg", "tmax").orderBy("station", "date")


def temperature_rain_pairs(clean: DataFrame) -> DataFrame:
    """Daily (tavg, prcp) points per station where both are present."""
    return (
        _dated(clean)
        .filter(_filled("tavg") & _filled("prcp"))
        .select("station", "date", "tavg", "prcp")
    )


def write_by_year(rows: DataFrame, path: str) -> None:
    """Overwrite a table of rows with a ``time`` at ``path``, in one folder per year.

    Rows whose time names no day share a folder. Read back, the table has a column
    ``year``, by which :func:`within_days` finds the folders it needs.
    """
    dated = rows.withColumn(YEAR, F.year(iso_date_or_midnight("time")))
    dated.hint("rebalance", F.col(YEAR)).write.mode("overwrite").partitionBy(YEAR).parquet(path)


def within_days(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose time is an ISO day from ``start`` to ``end``, both included.

    Of a table stored by :func:`write_by_year`, only the folders of those years are read.
    """
    first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    if YEAR in rows.columns:
        rows = rows.filter(F.col(YEAR).between(F.year(first), F.year(last))).drop(YEAR)
    return rows.filter(iso_date("time").between(first, last))


def weather_by_station_list(
    raw: DataFrame,
    stations: DataFrame,
    country: str = "VN",
    start: str = FETCH_START,
    end: str = FETCH_END,
) -> DataFrame:
    """Raw rows of one country's stations within an inclusive date range.

    Spark picks the join by the measured size of the station list.
    """
    ids = stations.filter(F.col("country") == F.lit(country)).select("station").distinct()
    return within_days(raw, start, end).join(ids, "station", "left_semi")


def weather_latest_revision(raw: DataFrame) -> DataFrame:
    """The latest landed revision of each station day.

    Of the rows for one station and date, the one with the latest fetched_at
    wins; ties go to the greatest time text, then the greatest tavg, tmin,
    tmax, prcp and wspd in turn, NULL and NaN lowest. The unused measures
    break any remaining tie, so the result does not depend on row order. A
    rerun over more rows gives the same result as one run over all rows.
    """
    dated = raw.withColumn("date", iso_date_or_midnight("time")).filter(F.col("date").isNotNull())
    order = [F.col("fetched_at"), F.col("time")] + [
        nan_to_null(m) for m in WEATHER_MEASURES + WEATHER_UNUSED
    ]
    latest = latest_per_key(dated, ["station", "date"], order)
    return latest.select(
        "station", "date", "time", *WEATHER_MEASURES, *WEATHER_UNUSED, "fetched_at"
    )


def latest_clean_days(raw: DataFrame) -> DataFrame:
    """One clean row per station and day, from the latest landed revision."""
    return _dated(clean_weather(weather_latest_revision(raw)))


def dry_spells(raw: DataFrame) -> DataFrame:
    """Every run of consecutive days without rain per station, with its length in days.

    A day without a row ends a run. The window holds a station's days, at most one row each.
    """
    dry = latest_clean_days(raw).where("prcp = 0").select("station", "date")
    number = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    # Along a run, date and row number grow together.
    runs = dry.withColumn("run", F.date_sub("date", number)).groupBy("station", "run")
    return runs.agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days")
    ).drop("run")


def daily_weather_series(raw: DataFrame) -> DataFrame:
    """A row for every day from a station's first to its last, gaps in temperature filled.

    A missing temperature lies on the line between the nearest known ones before and after
    it; without both it stays NULL. Rain and wind are not guessed. The windows hold a
    station's calendar days.
    """
    known = latest_clean_days(raw).select("station", "date", F.lit(True).alias("observed"), *WEATHER_MEASURES)
    span = known.groupBy("station").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = span.select("station", F.explode(F.sequence("first", "last")).alias("date"))
    days = days.join(known, ["station", "date"], "left")
    # Both frames grow with each row; one that shrinks would be read anew for every day.
    station = Window.partitionBy("station").rowsBetween(Window.unboundedPreceding, 0)
    upto, onward = station.orderBy("date"), station.orderBy(F.desc("date"))
    filled = []
    for m in ("tavg", "tmin", "tmax"):
        point = F.when(F.col(m).isNotNull(), F.struct("date", F.col(m).alias("value")))
        a, b = F.last(point, True).over(upto), F.last(point, True).over(onward)
        way, step = F.date_diff(b["date"], a["date"]), F.date_diff(F.col("date"), a["date"])
        filled.append(F.coalesce(m, a["value"] + (b["value"] - a["value"]) * step / way).alias(m))
    return days.select("station", "date", F.coalesce("observed", F.lit(False)).alias("observed"), *filled, "prcp", "wspd")


# Jobs over a data folder.


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_raw")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_weather(_raw(spark, data_dir))


def clean_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean weather table."""
    return _clean(spark, data_dir)


def prepare_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's typed view of the raw weather."""
    return prepare_weather(_raw(spark, data_dir))


def daily_rain_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain class of every raw weather row."""
    return daily_rain_class(_raw(spark, data_dir))


def monthly_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean temperatures per station."""
    return monthly_temperature(_clean(spark, data_dir))


def rain_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of days per rain class and station."""
    return rain_share(_clean(spark, data_dir))


def weekly_rainfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rainfall per station, calendar year with ISO week."""
    return weekly_rainfall(_clean(spark, data_dir), "calendar")


def weekly_rainfall_iso_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rainfall per station, ISO week-numbering year."""
    return weekly_rainfall(_clean(spark, data_dir), "iso")


def yearly_temperature_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly highest tmax and lowest tmin per station."""
    return yearly_temperature_extremes(_clean(spark, data_dir))


def yearly_temperature_extreme_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's hottest and coldest days per station."""
    return yearly_temperature_extreme_dates(_clean(spark, data_dir))


def monthly_climatology_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate normals per station, all years pooled."""
    return monthly_climatology(_clean(spark, data_dir))


def weather_monthly_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer or colder each station month was than usual."""
    return weather_monthly_anomaly(_clean(spark, data_dir))


def station_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed share of each listed station's reporting period."""
    return station_coverage(_raw(spark, data_dir), read_table(spark, data_dir, "stations"))


def quarterly_rain_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainfall per quarter and its share per station."""
    return quarterly_rain_share(_clean(spark, data_dir))


def weather_correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the five daily measures per station."""
    return weather_correlation_matrix(_clean(spark, data_dir))


def temperature_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature band per station."""
    return temperature_band(_clean(spark, data_dir))


def temperature_rain_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily (tavg, prcp) points per station."""
    return temperature_rain_pairs(_clean(spark, data_dir))


def weather_by_station_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weather of Vietnamese stations over the fetch range."""
    return weather_by_station_list(_raw(spark, data_dir), read_table(spark, data_dir, "stations"))


def weather_latest_revision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current table of latest weather revisions per station day."""
    return weather_latest_revision(_raw(spark, data_dir))


def search_weather_by_date_job(
    spark: SparkSession, data_dir: str, exact: str = "", contains: str = "2024-07"
) -> DataFrame:
    """Raw weather whose day text matches, newest first (default: July 2024)."""
    return search_by_text(prepare_weather(_raw(spark, data_dir)), "time", exact, contains)


def dry_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of dry days per station."""
    return dry_spells(_raw(spark, data_dir))


def daily_weather_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-free daily series per station, written as a table and read back."""
    series, path = daily_weather_series(_raw(spark, data_dir)), new_work_path(spark, "daily_weather_series")
    write_parquet(series, path)
    return spark.read.schema(series.schema).parquet(path)
