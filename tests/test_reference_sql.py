"""Each report against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import assert_same_rows
from dailyseries.plans import charts, cleaning, explore, loads, quotes, weather
from dailyseries.sources.tables import TABLE_NAMES

CASES = {
    "monthly_avg_close": (quotes.monthly_avg_close_job, quotes.MONTHLY_AVG_CLOSE_SQL),
    "yearly_close_extremes": (quotes.yearly_close_extremes_job, quotes.YEARLY_CLOSE_EXTREMES_SQL),
    "yearly_close_extreme_dates": (quotes.yearly_close_extreme_dates_job, quotes.YEARLY_CLOSE_EXTREME_DATES_SQL),
    "daily_move_labels": (quotes.daily_move_labels_job, quotes.DAILY_MOVE_LABELS_SQL),
    "move_share": (quotes.move_share_job, quotes.MOVE_SHARE_SQL),
    "parse_change_text": (quotes.parse_change_text_job, quotes.PARSE_CHANGE_TEXT_SQL),
    "weekly_volume": (quotes.weekly_volume_job, quotes.WEEKLY_VOLUME_SQL),
    "weekly_volume_iso_year": (quotes.weekly_volume_iso_year_job, quotes.WEEKLY_VOLUME_ISO_YEAR_SQL),
    "symbol_row_share": (quotes.symbol_row_share_job, quotes.SYMBOL_ROW_SHARE_SQL),
    "prepare_quotes": (quotes.prepare_quotes_job, quotes.PREPARE_QUOTES_SQL),
    "rejected_quotes": (cleaning.rejected_quotes_job, cleaning.REJECTED_QUOTES_SQL),
    "reject_counts": (cleaning.reject_counts_job, cleaning.REJECT_COUNTS_SQL),
    "clean_quotes": (cleaning.clean_quotes_job, cleaning.CLEAN_QUOTES_SQL),
    "first_record_per_day": (cleaning.first_record_per_day_job, cleaning.FIRST_RECORD_PER_DAY_SQL),
    "clean_weather": (weather.clean_weather_job, weather.CLEAN_WEATHER_SQL),
    "daily_rain_class": (weather.daily_rain_class_job, weather.DAILY_RAIN_CLASS_SQL),
    "monthly_temperature": (weather.monthly_temperature_job, weather.MONTHLY_TEMPERATURE_SQL),
    "rain_share": (weather.rain_share_job, weather.RAIN_SHARE_SQL),
    "weekly_rainfall": (weather.weekly_rainfall_job, weather.WEEKLY_RAINFALL_SQL),
    "weekly_rainfall_iso_year": (weather.weekly_rainfall_iso_year_job, weather.WEEKLY_RAINFALL_ISO_YEAR_SQL),
    "yearly_temperature_extremes": (weather.yearly_temperature_extremes_job, weather.YEARLY_TEMPERATURE_EXTREMES_SQL),
    "yearly_temperature_extreme_dates": (
        weather.yearly_temperature_extreme_dates_job,
        weather.YEARLY_TEMPERATURE_EXTREME_DATES_SQL,
    ),
    "monthly_climatology": (weather.monthly_climatology_job, weather.MONTHLY_CLIMATOLOGY_SQL),
    "quarterly_rain_share": (weather.quarterly_rain_share_job, weather.QUARTERLY_RAIN_SHARE_SQL),
    "temperature_band": (weather.temperature_band_job, weather.TEMPERATURE_BAND_SQL),
    "temperature_rain_pairs": (weather.temperature_rain_pairs_job, weather.TEMPERATURE_RAIN_PAIRS_SQL),
    "prepare_weather": (weather.prepare_weather_job, weather.PREPARE_WEATHER_SQL),
    "weather_by_station_list": (weather.weather_by_station_list_job, weather.WEATHER_BY_STATION_LIST_SQL),
    "weather_latest_revision": (weather.weather_latest_revision_job, weather.WEATHER_LATEST_REVISION_SQL),
    "coerce_quote_loads": (loads.coerce_quote_loads_job, loads.COERCE_QUOTE_LOADS_SQL),
    "load_quote_batches": (loads.load_quote_batches_job, loads.LOAD_QUOTE_BATCHES_SQL),
    "latest_stored_quote": (loads.latest_stored_quote_job, loads.LATEST_STORED_QUOTE_SQL),
    "quote_load_log": (loads.quote_load_log_job, loads.QUOTE_LOAD_LOG_SQL),
    "station_coverage": (weather.station_coverage_job, weather.STATION_COVERAGE_SQL),
    "weather_monthly_anomaly": (weather.weather_monthly_anomaly_job, weather.WEATHER_MONTHLY_ANOMALY_SQL),
    "revised_quotes": (quotes.revised_quotes_job, quotes.REVISED_QUOTES_SQL),
    "yearly_performance": (charts.yearly_performance_job, charts.YEARLY_PERFORMANCE_SQL),
    "row_count": (explore.row_count_job, explore.ROW_COUNT_SQL),
}


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, test_data_root, folder, name):
    data_dir = os.path.join(test_data_root, folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    result = con.execute(sql)
    expected = result.fetchall()
    assert [d[0] for d in result.description] == df.columns
    assert_same_rows(got, expected, name)
