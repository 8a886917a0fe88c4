"""Small hand-built inputs that pin down the semantics of each rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailyseries.functions import change_parts, day_first_date, decimal_number, integer_number, move_label, rain_class, round_half_even
from dailyseries.operators import pairwise_correlation, upsert, last_row_per_key
from dailyseries.plans.charts import moving_averages
from dailyseries.plans.cleaning import clean_quotes, rejected_quotes
from dailyseries.plans.ingest import clean_crawls, crawl_completeness, flatten_pages
from dailyseries.plans.quotes import weekly_volume, yearly_close_extreme_dates
from dailyseries.plans.weather import clean_weather, monthly_temperature, weekly_rainfall, yearly_temperature_extreme_dates
from dailyseries.sources.pages import numbers_as_strings
from dailyseries.sources.tables import QUOTE_FIELDS, QUOTE_PAGES, QUOTES_RAW, WEATHER_RAW

TS = dt.datetime(2024, 1, 1)


def quote_rows(spark, rows, symbol="HPG"):
    """Raw quote rows from (pos, Ngay, open, high, low, close, matched_volume, change)."""
    data = []
    for pos, ngay, open_, high, low, close, vol, *rest in rows:
        change = rest[0] if rest else "0(0 %)"
        fields = {f: "1" for f in QUOTE_FIELDS}
        fields.update(Ngay=ngay, GiaMoCua=open_, GiaCaoNhat=high, GiaThapNhat=low, GiaDongCua=close,
                      KhoiLuongKhopLenh=vol, ThayDoi=change)
        data.append((pos, symbol, TS, *[fields[f] for f in QUOTE_FIELDS]))
    return spark.createDataFrame(data, QUOTES_RAW)


def test_number_text(spark):
    texts = [" 12 ", "1e3", "1,234", "abc", "--", "", None, "NaN", "1d", ".5", "12.", "1e999", "-3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(decimal_number("t"), integer_number("t")).collect()]
    assert got == [(12.0, 12), (1000.0, None), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (None, None), (None, None), (0.5, None), (12.0, None), (None, None), (-3.0, -3)]


def test_day_first_dates(spark):
    texts = ["02/01/2020", "2/1/2020", "31/02/2020", "2020-01-02", "", None, "29/2/2020", "02/01/0000", "002/01/2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(day_first_date("t")).collect()]
    d = dt.date
    assert got == [d(2020, 1, 2), d(2020, 1, 2), None, None, None, None, d(2020, 2, 29), None, None]


def test_python_rounding(spark):
    values = [27.15, 27.25, 0.125, -0.001, 2.675, 1234567.125]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [tuple(r) for r in df.select(round_half_even("v", 1), round_half_even("v", 2)).collect()]
    assert got == [(round(v, 1) + 0.0, round(v, 2) + 0.0) for v in values]


def test_change_text_and_move(spark):
    cases = [
        ("-1.05(-3.52 %)", -1.05, -3.52, "down"),
        ("0.65(2.36 %)", 0.65, 2.36, "up"),
        ("0(0.00 %)", 0.0, 0.0, "flat"),
        ("+1(+2 %) tail", 1.0, 2.0, "up"),
        ("0.65(2.36%)", 0.0, 0.0, "up"),
        (".5(1 %)", 0.0, 0.0, "up"),
        ("n/a", 0.0, 0.0, None),
        (" 0.65(2.36 %)", 0.0, 0.0, "up"),
        ("−0.40(−0.73 %)", 0.0, 0.0, None),
        ("-0.00(0 %)", -0.0, 0.0, "flat"),
        ("", 0.0, 0.0, None),
        (None, 0.0, 0.0, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    value, percent = change_parts("t")
    got = [tuple(r) for r in df.select(value, percent, move_label("t")).collect()]
    assert got == [c[1:] for c in cases]


def test_rain_class(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 9.9, 10.0, 49.9, 50.0, -1.0, None]], "p double")
    got = [r[0] for r in df.select(rain_class("p")).collect()]
    assert got == ["No rain", "Light", "Moderate", "Moderate", "Heavy", "Light", None]


CLEANING_ROWS = [
    (0, "02/01/2020", "10", "12", "9", "11", "100"),
    (1, "02/01/2020", "10", "12", "9", "10", "100"),
    (2, "31/02/2020", "10", "12", "9", "11", "100"),
    (3, "03/01/2020", "10", "12", "9", "abc", "100"),
    (4, "03/01/2020", "10", "12", "9", "11", "100"),
    (5, "06/01/2020", "10", "8", "9", "11", "-1"),
    (6, "07/01/2020", "10", "8", "9", "11", "100"),
    (7, "08/01/2020", "10", "12", "9", "13", "100"),
    (8, "09/01/2020", "99", "12", "9", "12", "0"),
    (9, "2/1/2020", "10", "12", "9", "11", "100"),
    (10, "10/01/2020", "10", "12", "9", None, "100"),
]


def test_cleaning_rules(spark):
    raw = quote_rows(spark, CLEANING_ROWS)
    ids = sorted(r.id for r in clean_quotes(raw).collect())
    assert ids == ["2020-01-02_0", "2020-01-02_9", "2020-01-09_8"]
    reasons = {r.source_pos: r.reject_reason for r in rejected_quotes(raw).collect()}
    assert reasons == {
        1: "duplicate_date", 2: "invalid_date", 3: "invalid_number", 4: "duplicate_date",
        5: "negative_value", 6: "high_below_low", 7: "close_out_of_range", 10: "invalid_number",
    }


def test_weather_imputation(spark):
    rows = [
        (None, 24.0, 32.0, None), (28.0, None, 33.0, 9.9), (28.0, 25.0, None, 10.0),
        (None, None, 33.0, 49.9), (None, 24.0, 30.5, 50.0), (None, 24.0, 30.3, -1.0),
        (float("nan"), 24.0, 30.0, float("nan")),
    ]
    raw = spark.createDataFrame(
        [("S", f"2020-01-0{i + 1}", a, b, c, p, None, None, None, None, None, None, TS) for i, (a, b, c, p) in enumerate(rows)],
        WEATHER_RAW,
    )
    clean = clean_weather(raw)
    got = [(r.tavg, r.tmin, r.tmax, r.prcp, r.wspd) for r in clean.orderBy("time").collect()]
    assert got == [
        (28.0, 24.0, 32.0, 0.0, 0.0), (28.0, 23.0, 33.0, 9.9, 0.0), (28.0, 25.0, 31.0, 10.0, 0.0),
        (None, None, 33.0, 49.9, 0.0), (27.2, 24.0, 30.5, 50.0, 0.0), (27.1, 24.0, 30.3, -1.0, 0.0),
        (27.0, 24.0, 30.0, 0.0, 0.0),
    ]
    twice = clean_weather(clean.select("station", "time", "tavg", "tmin", "tmax", "prcp", "wspd",
                                       *[F.lit(None).cast("double").alias(c) for c in ["snow", "wdir", "wpgt", "tsun", "pres"]],
                                       F.lit(TS).alias("fetched_at")))
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)


def weather_frame(spark, rows):
    """Weather rows from (time, tavg, tmin, tmax, prcp)."""
    return spark.createDataFrame(
        [("S", t, a, b, c, p, 1.0, None, None, None, None, None, TS) for t, a, b, c, p in rows], WEATHER_RAW
    )


def test_weekly_rainfall_year_boundary(spark):
    clean = clean_weather(weather_frame(spark, [("2024-01-01", 1.0, 1.0, 1.0, 1.0), ("2024-12-30", 1.0, 1.0, 1.0, 2.0)]))
    assert [tuple(r) for r in weekly_rainfall(clean).collect()] == [("S", 2024, 1, 3.0)]
    assert [tuple(r) for r in weekly_rainfall(clean, "iso").collect()] == [("S", 2024, 1, 1.0), ("S", 2025, 1, 2.0)]


def test_weekly_volume_null_addend(spark):
    raw = quote_rows(spark, [(0, "02/01/2020", "1", "1", "1", "1", "100"), (1, "03/01/2020", "1", "1", "1", "1", "10")])
    raw = raw.withColumn("KLThoaThuan", F.when(F.col("source_pos") == 0, None).otherwise(F.lit("5")))
    assert [r.total_volume for r in weekly_volume(raw).collect()] == [15.0]


def test_monthly_temperature_complete_cases(spark):
    clean = clean_weather(weather_frame(spark, [("2020-01-01", 28.0, 24.0, 32.0, 0.0), ("2020-01-02", 40.0, None, None, 0.0)]))
    assert [tuple(r) for r in monthly_temperature(clean).collect()] == [("S", 2020, 1, 28.0, 32.0, 24.0)]


def test_close_extreme_ties_and_repeats(spark):
    closes = ["5", "5", "1", "1", "1"]
    raw = quote_rows(spark, [(i, f"0{i + 1}/01/2020", "1", "9", "0", c, "1") for i, c in enumerate(closes)])
    assert yearly_close_extreme_dates(raw).count() == 6
    repeated = quote_rows(spark, [(0, "01/01/2020", "1", "9", "0", "9", "1"), (1, "01/01/2020", "1", "9", "0", "9", "1"),
                                  (2, "02/01/2020", "1", "9", "0", "1", "1")])
    assert yearly_close_extreme_dates(repeated).count() == 1
    weather = clean_weather(weather_frame(spark, [("2020-01-01", 20.0, 10.0, 30.0, 0.0), ("2020-01-01", 20.0, 10.0, 30.0, 0.0),
                                                  ("2020-01-02", 20.0, 5.0, 25.0, 0.0)]))
    assert yearly_temperature_extreme_dates(weather).count() == 2


def test_moving_average_warm_up(spark):
    rows = []
    for i, c in enumerate([1, 2, 3, None, 5, 6, 7]):
        rows.append((i, f"0{i + 1}/01/2020", "1", "99", "0", None if c is None else str(c), "1"))
    clean = clean_quotes(quote_rows(spark, rows))
    got = [r.ma_3 for r in moving_averages(clean, windows=(3,)).collect()]
    # The NULL close is rejected by the cleaner, so the window runs over 6 rows.
    assert got == [None, None, 2.0, 10 / 3, 14 / 3, 6.0]


def test_correlation_pairwise_nulls_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 5.0), (None, 9.0), (4.0, 4.0), (7.0, None)], "x double, y double")
    got = {(r.col_x, r.col_y): r.corr for r in pairwise_correlation(df, ["x", "y"]).collect()}
    assert got[("x", "y")] == pytest.approx(0.5) and got[("x", "y")] == got[("y", "x")]
    assert got[("x", "x")] == 1.0
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    got = {(r.col_x, r.col_y): r.corr for r in pairwise_correlation(const, ["x", "y"]).collect()}
    assert got[("x", "y")] is None and got[("x", "x")] is None and got[("y", "y")] == 1.0


def page(crawl, index, payload, fetched=TS):
    return (crawl, "HPG", index, fetched, payload)


def test_page_stop_rule_and_literal_numbers(spark):
    rec = '{"Ngay": "02/01/2020", "GiaDongCua": 103958375000.0, "ThayDoi": "x: 1, y"}'
    pages = spark.createDataFrame(
        [
            page(1, 1, '{"Data": {"Data": [%s, %s]}}' % (rec, rec)),
            page(1, 2, '{"Data": {"Data": []}}'),
            page(1, 3, '{"Data": {"Data": [%s]}}' % rec),
            page(2, 1, '{"Data": {"Data": [%s]}}' % rec),
            page(2, 2, "<html>error</html>"),
            page(3, 2, '{"Data": {"Data": [%s]}}' % rec),
        ],
        QUOTE_PAGES,
    )
    flat = flatten_pages(pages).orderBy("crawl_id", "record_pos").collect()
    assert [(r.crawl_id, r.record_pos) for r in flat] == [(1, 0), (1, 1), (2, 0)]
    assert flat[0].GiaDongCua == "103958375000.0" and flat[0].ThayDoi == "x: 1, y" and flat[0].GiaMoCua is None
    report = {r.crawl_id: (r.pages_landed, r.pages_kept, r.records, r.ended_cleanly) for r in crawl_completeness(pages).collect()}
    assert report == {1: (3, 1, 2, True), 2: (2, 1, 1, False), 3: (1, 0, 0, False)}


def test_upsert_last_wins_and_replay(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    batch = spark.createDataFrame([("b", 3, 1), ("c", 4, 2), ("c", 5, 3)], "id string, v int, line int")
    winners = last_row_per_key(batch, "id", [F.col("line")]).select("id", "v")
    once = upsert(target, winners, "id")
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 3), ("c", 5)]
    assert sorted(map(tuple, upsert(once, winners, "id").collect())) == [("a", 1), ("b", 3), ("c", 5)]


def test_crawl_cleaning_orders_positions_numerically(spark):
    def rec(day):
        return ('{"Ngay": "%s", "GiaDongCua": "10", "GiaDieuChinh": "1", "ThayDoi": "0(0 %%)", '
                '"KhoiLuongKhopLenh": "1", "GiaTriKhopLenh": "1", "KLThoaThuan": "1", "GtThoaThuan": "1", '
                '"GiaMoCua": "10", "GiaCaoNhat": "11", "GiaThapNhat": "9"}' % day)
    # Positions 9 and 10 repeat one day: as text "10" sorts before "9".
    days = [f"{d:02d}/03/2020" for d in range(1, 10)] + ["15/03/2020", "15/03/2020"]
    pages = spark.createDataFrame([page(7, 1, '{"Data": {"Data": [%s]}}' % ", ".join(rec(d) for d in days))], QUOTE_PAGES)
    clean, rejected = clean_crawls(flatten_pages(pages, with_fetched_at=True))
    assert "2020-03-15_9" in [r.id for r in clean.collect()]
    assert [r.record_pos for r in rejected.collect()] == [10]


def test_only_text_with_bare_numbers_is_rewritten(spark):
    texts = {'{"a": 1, "b": [-2.50, "3"]}': '{"a": "1", "b": ["-2.50", "3"]}', "7": '"7"', '{"a":\n 1e5}': '{"a":\n "1e5"}',
             '{"a": "1,2: 3", "b": null}': '{"a": "1,2: 3", "b": null}', '{"a": "x"}': '{"a": "x"}', None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", numbers_as_strings(F.col("t")).alias("n"))
    assert {r.t: r.n for r in rows.collect()} == texts
    assert "CASE WHEN RLIKE" in rows._jdf.queryExecution().analyzed().toString()
