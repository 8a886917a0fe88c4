"""Reports and stored versions on a few rows; expected values are worked out by hand."""

from __future__ import annotations

import datetime
import json
import os

from compare import assert_same_rows
from dailyseries import jobs
from dailyseries.plans import charts, exports, ingest, publish, quotes, weather
from dailyseries.plans.loads import load_quote_batches_job
from dailyseries.sources.files import read_json
from dailyseries.sources.tables import QUOTE_FIELDS, SCHEMAS, read_table

DAY = datetime.date


def page(days):
    return json.dumps({"Data": {"Data": [{"Ngay": d} for d in days]}})


def test_gaps_lie_within_a_crawl_and_on_trading_days(spark):
    # Two overlapping crawls of A, one of A far later, and one of B.
    crawls = [
        (1, "A", page(["02/01/2020", "06/01/2020"])), (2, "A", page(["3/1/2020", "09/01/2020", "31/02/2020"])),
        (3, "A", page(["04/01/2021"])), (4, "B", page(["02/01/2020", "03/01/2020"])),
    ]
    pages = spark.createDataFrame([(c, s, 1, p) for c, s, p in crawls], "crawl_id long, symbol string, page_index int, payload string")
    pages = pages.selectExpr("crawl_id", "symbol", "page_index", "timestamp'2021-02-01' fetched_at", "payload")
    traded = ["02/01/2020", "03/01/2020", "06/01/2020", "7/1/2020", "08/01/2020", "10/01/2020", "01/06/2020", "abc", None]
    raw = spark.createDataFrame([(d,) for d in traded], "Ngay string")
    got = ingest.crawl_gaps(pages, raw).collect()
    assert sorted(map(tuple, got)) == [("A", DAY(2020, 1, 7)), ("A", DAY(2020, 1, 8))]


def test_revised_days_compare_closes_as_numbers(spark):
    rows = [(1, "A", "2/1/2020", "10.5"), (2, "A", "02/01/2020", " 10.50 "), (3, "A", "03/01/2020", "9"),
            (4, "A", "03/01/2020", "8"), (5, "A", "3/1/2020", "9"), (6, "B", "03/01/2020", "abc")]
    raw = spark.createDataFrame(rows, "source_pos long, symbol string, Ngay string, GiaDongCua string")
    assert list(map(tuple, quotes.revised_quotes(raw).collect())) == [("A", DAY(2020, 1, 3), 3, 2, 9.0, 9.0)]


def test_yearly_performance_counts_the_first_row_of_a_day(spark):
    rows = [("2020-01-02_9", "A", DAY(2020, 1, 2), 10.0), ("2020-01-02_10", "A", DAY(2020, 1, 2), 99.0),
            ("2020-01-03_11", "A", DAY(2020, 1, 3), 20.0), ("2020-01-06_12", "A", DAY(2020, 1, 6), 5.0),
            ("2021-01-04_13", "A", DAY(2021, 1, 4), 0.0), ("2021-01-05_14", "A", DAY(2021, 1, 5), 1.0)]
    clean = spark.createDataFrame(rows, "id string, symbol string, date date, adjusted_price double")
    assert sorted(map(tuple, charts.yearly_performance(clean).collect())) == [
        ("A", 2020, 3, 10.0, 5.0, -50.0, 75.0), ("A", 2021, 2, 0.0, 1.0, None, 0.0)]


def test_station_coverage_lists_stations_without_rows(spark):
    raw = spark.createDataFrame(
        [("x", "2020-01-01"), ("x", "2020-01-01 00:00:00"), ("x", "2020-01-04"), ("x", "2019-12-31"), ("z", "2020-01-01")],
        "station string, time string")
    stations = spark.createDataFrame(
        [("x", DAY(2020, 1, 1), DAY(2020, 1, 4)), ("y", DAY(2025, 10, 14), None), ("late", DAY(2026, 1, 1), None)],
        "station string, daily_start date, daily_end date")
    assert sorted(map(tuple, weather.station_coverage(raw, stations).collect())) == [
        ("late", None, None, 0, 0, None), ("x", DAY(2019, 12, 31), DAY(2020, 1, 4), 2, 4, 0.5), ("y", None, None, 0, 2, 0.0)]


def test_a_search_is_exported_in_order_and_replaces_the_last(spark, odd_dir, scratch):
    found = quotes.search_quotes_by_date_job(spark, odd_dir)
    expected = found.collect()
    dates = [r.date or DAY.min for r in expected]
    assert expected and dates == sorted(dates, reverse=True)
    assert_same_rows(exports.export_quote_search(spark, odd_dir, scratch).collect(), expected, "csv")
    assert_same_rows(read_json(spark, os.path.join(scratch, "json"), found.schema).collect(), expected, "json")
    assert exports.export_quote_search(spark, odd_dir, scratch, contains="no such day").collect() == []


def test_published_reports_restate_the_tables(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "quotes_raw")
    for _ in range(2):
        got = publish.publish_quote_reports(raw.select("symbol", *QUOTE_FIELDS), scratch)
    closes = quotes.monthly_avg_close(raw).collect()
    expected = [("monthly_avg_close", r.symbol, r.year, r.month, None, "avg_close", r.avg_close) for r in closes]
    assert_same_rows(got.where("report = 'monthly_avg_close'").collect(), expected)
    moves = [("move_share", r.symbol, None, None, r.move, "percent", r.percent) for r in quotes.move_share(raw).collect()]
    assert_same_rows(got.where("report = 'move_share'").collect(), moves)
    dates = spark.read.parquet(os.path.join(scratch, "yearly_close_extreme_dates"))
    assert_same_rows(dates.collect(), quotes.yearly_close_extreme_dates(raw).collect())
    rain = publish.publish_weather_reports(read_table(spark, odd_dir, "weather_raw"), scratch)
    named = {r.report: set(r.m) for r in rain.groupBy("report").agg({"measure": "collect_set"}).toDF("report", "m").collect()}
    assert named == {
        "monthly_temperature": {"avg_tavg", "avg_tmax", "avg_tmin"}, "rain_share": {"days", "percent"},
        "weekly_rainfall": {"sum_prcp"}, "yearly_temperature_extremes": {"max_tmax", "min_tmin"}}


def test_loads_and_crawls_add_up_in_one_store(spark, odd_dir, scratch):
    jobs.run_load_batches(spark, odd_dir, scratch, "a")
    loaded = load_quote_batches_job(spark, odd_dir)
    jobs.run_ingest(spark, odd_dir, scratch, "b")
    # A version that did not finish is not started from.
    spark.range(3).write.parquet(os.path.join(scratch, "store", "broken"))
    jobs.run_load_batches(spark, odd_dir, scratch, "c")
    expected = ingest.land_clean_load_quotes(read_table(spark, odd_dir, "quote_pages"), loaded)
    store = lambda v: spark.read.schema(SCHEMAS["quotes_store"]).parquet(os.path.join(scratch, "store", v))
    assert_same_rows(store("b").collect(), expected.collect())
    assert store("c").count() == store("b").count()
    log = spark.read.parquet(os.path.join(scratch, "load_log", "c"))
    assert log.agg({"inserted": "sum"}).first()[0] == 0
    assert spark.read.parquet(os.path.join(scratch, "rejected", "b")).where("reject_reason is null").count() == 0
