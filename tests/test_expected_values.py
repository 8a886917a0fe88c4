"""Reports, searches and chart series on a few made-up rows; expected values are worked out by hand."""

from __future__ import annotations

import datetime
import glob
import math
import os

import pytest

from compare import assert_same_rows
from dailyseries import jobs
from dailyseries.operators.shares import category_share, percent_of_total
from dailyseries.plans import charts, explore, quotes, weather

DAY = datetime.date


@pytest.fixture(scope="module")
def raw_quotes(spark):
    rows = [
        (1, "A", "02/01/2020", "10", "1(11 %)", "100", "5"),
        (2, "A", "3/1/2020", "20.5", "-1.5(-7 %)", "200", "x"),
        (3, "A", "04/02/2020", "7", "0(0 %)", "1", "0"),
        (4, "A", "31/02/2020", "99", "abc", None, "0"),  # no such day
        (5, "A", "05/01/2021", "8", "2(3 %)", "1", "1"),
        (6, "B", "02/01/2020", "abc", "3(1 %)", "1", "1"),
    ]
    names = "Ngay string, GiaDongCua string, ThayDoi string, KhoiLuongKhopLenh string, KLThoaThuan string"
    return spark.createDataFrame(rows, f"source_pos long, symbol string, {names}")


@pytest.fixture(scope="module")
def clean_weather(spark):
    rows = [
        ("x", "2020-01-31", 10.0, 5.0, 15.0, 0.0, 4.0),
        ("x", "2021-01-01", 20.0, 12.0, 25.0, 3.0, 6.0),
        ("x", "2020-04-01", None, None, 30.0, 1.0, 0.0),
        ("x", "2020-02-30", 50.0, 50.0, 50.0, 100.0, 1.0),  # no such day
        ("y", "2020-07-01", 1.0, 1.0, 1.0, 0.0, 2.0),
    ]
    measures = "tavg double, tmin double, tmax double, prcp double, wspd double"
    return spark.createDataFrame(rows, f"station string, time string, {measures}")


def test_close_reports_count_real_days_with_a_price(raw_quotes):
    means = [("A", 2020, 1, 15.25), ("A", 2020, 2, 7.0), ("A", 2021, 1, 8.0)]
    assert list(map(tuple, quotes.monthly_avg_close(raw_quotes).collect())) == means
    extremes = [("A", 2020, 20.5, 7.0), ("A", 2021, 8.0, 8.0)]
    assert list(map(tuple, quotes.yearly_close_extremes(raw_quotes).collect())) == extremes


def test_move_share_leaves_out_rows_without_a_move(raw_quotes):
    shares = [("A", "up", 50.0), ("A", "down", 25.0), ("A", "flat", 25.0), ("B", "up", 100.0)]
    assert_same_rows(quotes.move_share(raw_quotes).collect(), shares)


def test_prepared_quotes_keep_every_row_and_are_found_by_day_text(raw_quotes):
    prepared = quotes.prepare_quotes(raw_quotes)
    assert_same_rows(prepared.collect(), [
        (1, "A", "02/01/2020", DAY(2020, 1, 2), 2020, 1, 1, 10.0, 100.0, 5.0),
        (2, "A", "3/1/2020", DAY(2020, 1, 3), 2020, 1, 1, 20.5, 200.0, None),
        (3, "A", "04/02/2020", DAY(2020, 2, 4), 2020, 2, 6, 7.0, 1.0, 0.0),
        (4, "A", "31/02/2020", None, None, None, None, 99.0, None, 0.0),
        (5, "A", "05/01/2021", DAY(2021, 1, 5), 2021, 1, 1, 8.0, 1.0, 1.0),
        (6, "B", "02/01/2020", DAY(2020, 1, 2), 2020, 1, 1, None, 1.0, 1.0),
    ])

    def found(**text):
        return [r.source_pos for r in quotes.search_by_text(prepared, "Ngay", **text).collect()]

    assert sorted(found(exact="02/01/2020")) == [1, 6]
    assert found(exact="2/1/2020") == []
    assert found(contains="1/2020") in ([2, 1, 6], [2, 6, 1])
    newest_first = found(contains="2020")
    assert newest_first[:2] == [3, 2] and sorted(newest_first[2:4]) == [1, 6] and newest_first[4] == 4


def test_shares_per_category(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "kind string")
    assert_same_rows(category_share(rows, "kind").collect(), [("a", 2, 66.67), ("b", 1, 33.33)])
    with_null = category_share(rows, "kind", with_null=True)
    assert_same_rows(with_null.collect(), [("a", 2, 50.0), ("b", 1, 25.0), (None, 1, 25.0)])
    sums = spark.createDataFrame([("s", 1.0), ("s", 2.0), ("t", 0.0)], "series string, value double")
    got = percent_of_total(sums, "value", ["series"], 1)
    assert_same_rows(got.collect(), [("s", 1.0, 33.3), ("s", 2.0, 66.7), ("t", 0.0, None)])


def test_rain_reports(clean_weather):
    assert_same_rows(weather.rain_share(clean_weather).collect(), [
        ("x", "No rain", 1, 25.0), ("x", "Light", 2, 50.0), ("x", "Heavy", 1, 25.0), ("y", "No rain", 1, 100.0)])
    quarters = [("x", 1, 3.0, 75.0), ("x", 2, 1.0, 25.0), ("y", 3, 0.0, None)]
    assert_same_rows(weather.quarterly_rain_share(clean_weather).collect(), quarters)


def test_temperature_reports_and_series(clean_weather):
    assert_same_rows(weather.monthly_climatology(clean_weather).collect(), [
        ("x", 1, 15.0, 3.0, 5.0), ("x", 4, None, 1.0, 0.0), ("y", 7, 1.0, 0.0, 2.0)])
    assert_same_rows(weather.yearly_temperature_extremes(clean_weather).collect(), [
        ("x", 2020, 30.0, 5.0), ("x", 2021, 25.0, 12.0), ("x", None, 50.0, 50.0), ("y", 2020, 1.0, 1.0)])
    assert list(map(tuple, weather.temperature_band(clean_weather).collect())) == [
        ("x", DAY(2020, 1, 31), 5.0, 10.0, 15.0), ("x", DAY(2020, 4, 1), None, None, 30.0),
        ("x", DAY(2021, 1, 1), 12.0, 20.0, 25.0), ("y", DAY(2020, 7, 1), 1.0, 1.0, 1.0)]
    assert_same_rows(weather.temperature_rain_pairs(clean_weather).collect(), [
        ("x", DAY(2020, 1, 31), 10.0, 0.0), ("x", DAY(2021, 1, 1), 20.0, 3.0), ("y", DAY(2020, 7, 1), 1.0, 0.0)])


def test_prepared_weather_has_calendar_parts_and_no_nan(clean_weather):
    raw = clean_weather.where("time in ('2021-01-01', '2020-02-30')").replace({3.0: math.nan}, subset=["prcp"])
    assert_same_rows(weather.prepare_weather(raw).collect(), [
        ("x", "2021-01-01", DAY(2021, 1, 1), 2021, 1, 53, 20.0, 12.0, 25.0, None, 6.0),
        ("x", "2020-02-30", None, None, None, None, 50.0, 50.0, 50.0, 100.0, 1.0)])


def test_chart_series_of_quotes(spark):
    rows = [("b", "A", DAY(2020, 1, 3), 5.0, 6.0, 4.0, 5.0, 2_500_000), ("a", "A", DAY(2020, 1, 2), 5.0, 6.0, 4.0, 4.5, 0)]
    prices = "open_price double, high_price double, low_price double, close_price double, matched_volume long"
    clean = spark.createDataFrame(rows, f"id string, symbol string, date date, {prices}")
    assert list(map(tuple, charts.price_volume_series(clean).collect())) == [
        ("a", "A", DAY(2020, 1, 2), 4.5, 0.0), ("b", "A", DAY(2020, 1, 3), 5.0, 2.5)]
    assert list(map(tuple, charts.candles(clean).collect())) == [
        ("a", "A", DAY(2020, 1, 2), 5.0, 6.0, 4.0, 4.5, "down"), ("b", "A", DAY(2020, 1, 3), 5.0, 6.0, 4.0, 5.0, "up")]


def test_browsing_a_table(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "n int, name string")
    assert_same_rows(explore.row_counts({"t": table, "none": table.where("false")}).collect(), [("t", 3), ("none", 0)])
    columns = [("t", 1, "n", "int", True), ("t", 2, "name", "string", True)]
    assert_same_rows(explore.describe_schema(spark, {"t": table}).collect(), columns)
    query = "SELECT n, count(name) AS names FROM t GROUP BY n"
    assert_same_rows(explore.run_sql(spark, table, query).collect(), [(1, 2), (2, 0)])


def test_a_date_range_reads_the_folders_of_its_years_only(spark, clean_weather, scratch):
    weather.write_by_year(clean_weather, scratch)
    stored = spark.read.schema(clean_weather.selectExpr("*", "1 AS year").schema).parquet(scratch)
    assert_same_rows(stored.drop("year").collect(), clean_weather.collect())
    for other in glob.glob(os.path.join(scratch, "year=2021", "*.parquet")):
        with open(other, "wb") as f:
            f.write(b"unreadable")
    for crc in glob.glob(os.path.join(scratch, "year=2021", ".*.crc")):
        os.remove(crc)
    stations = spark.createDataFrame([("x", "VN"), ("x", "VN"), ("y", "LA")], "station string, country string")
    got = weather.weather_by_station_list(stored, stations, "VN", "2020-01-31", "2020-12-31")
    assert_same_rows(got.collect(), [
        ("x", "2020-01-31", 10.0, 5.0, 15.0, 0.0, 4.0), ("x", "2020-04-01", None, None, 30.0, 1.0, 0.0)])


def test_clean_weather_is_written_in_all_formats(spark, odd_dir, scratch):
    jobs.run_clean_weather(spark, odd_dir, scratch)
    expected = weather.clean_weather_job(spark, odd_dir)
    stored = spark.read.parquet(os.path.join(scratch, "clean_weather")).select(*expected.columns)
    assert_same_rows(stored.collect(), expected.collect())
    assert spark.read.option("header", True).csv(os.path.join(scratch, "clean_weather_csv")).columns == expected.columns
