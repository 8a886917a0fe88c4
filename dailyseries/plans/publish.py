"""From landed records to finished reports in one run.

The landed records are stored once and every report is computed from that table,
so files are parsed a single time. Each report is written as its own table under
the output folder and replaces that of an earlier run.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyseries.plans import quotes, weather
from dailyseries.sources.files import write_parquet

QUOTE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_avg_close": quotes.monthly_avg_close,
    "yearly_close_extremes": quotes.yearly_close_extremes,
    "move_share": quotes.move_share,
    "weekly_volume": quotes.weekly_volume,
    "yearly_close_extreme_dates": quotes.yearly_close_extreme_dates,
}
WEATHER_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_temperature": weather.monthly_temperature,
    "rain_share": weather.rain_share,
    "weekly_rainfall": weather.weekly_rainfall,
    "yearly_temperature_extremes": weather.yearly_temperature_extremes,
    "yearly_temperature_extreme_dates": weather.yearly_temperature_extreme_dates,
}


def stored(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def measures(report: DataFrame, name: str, series: str, category: str) -> DataFrame:
    """A report as one row per report row and measure, so that reports can be stacked.

    ``period`` is the report's month or week. Parts of the key that it lacks are NULL.
    """
    period = next((c for c in ("month", "week") if c in report.columns), None)
    keys = {"year": "year", "period": period, category: category}
    parts = [
        (F.col(c) if c in report.columns else F.lit(None)).cast("string" if k == category else "int").alias(k)
        for k, c in ((k, c or "") for k, c in keys.items())
    ]
    values = [c for c in report.columns if c not in (series, *keys.values())]
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in values])
    return report.select(F.lit(name).alias("report"), series, *parts, F.inline(pairs))


def _publish(source: DataFrame, reports: dict, out: str, series: str, category: str) -> DataFrame:
    tables = {name: stored(report(source), os.path.join(out, name)) for name, report in reports.items()}
    # The extreme dates hold several days a row and are only written.
    return reduce(
        DataFrame.unionByName,
        [measures(t, name, series, category) for name, t in tables.items() if not name.endswith("extreme_dates")],
    )


def publish_quote_reports(records: DataFrame, out: str) -> DataFrame:
    """Write the five quote reports over all landed ``records``, uncleaned; return their measures."""
    return _publish(stored(records, os.path.join(out, "landed_quotes")), QUOTE_REPORTS, out, "symbol", "move")


def publish_weather_reports(records: DataFrame, out: str) -> DataFrame:
    """Clean the landed ``records``, write them and the five weather reports; return their measures."""
    clean = stored(weather.clean_weather(records), os.path.join(out, "clean_weather"))
    return _publish(clean, WEATHER_REPORTS, out, "station", "rain_class")
