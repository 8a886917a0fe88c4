"""Signals, spells, series and audits on a few rows made up for the tests; expected values are worked out by hand."""

from __future__ import annotations

import datetime
import os

import pytest

from compare import assert_same_rows
from dailyseries import jobs
from dailyseries.plans import charts, exports, loads, quotes, weather
from dailyseries.sources.files import read_json
from dailyseries.sources.tables import QUOTES_STORE, WEATHER_RAW

DAY = datetime.date
AT = datetime.datetime(2024, 1, 1)


def observations(spark, rows):
    """Landed weather of (station, time, tavg, tmin, tmax, prcp, wspd)."""
    return spark.createDataFrame([(*r, None, None, None, None, None, AT) for r in rows], WEATHER_RAW)


def test_a_dry_spell_ends_at_rain_or_a_missing_day(spark):
    rain = {"2023-12-30": 0.0, "2023-12-31": None, "2024-01-01": 0.0, "2024-01-02": 3.0, "2024-01-03": 0.0, "2024-01-05": 0.0, "2024-01-06": -1.0}
    raw = observations(spark, [("x", d, None, None, None, p, None) for d, p in rain.items()] + [("y", "2024-01-01", None, None, None, 5.0, None)])
    assert sorted(map(tuple, weather.dry_spells(raw).collect())) == [
        ("x", DAY(2023, 12, 30), DAY(2024, 1, 1), 3), ("x", DAY(2024, 1, 3), DAY(2024, 1, 3), 1), ("x", DAY(2024, 1, 5), DAY(2024, 1, 5), 1)]


def test_gaps_in_temperature_lie_on_a_line(spark):
    raw = observations(spark, [
        ("x", "2024-01-01", 10.0, None, None, None, 1.0), ("x", "2024-01-02 00:00:00", None, 5.0, None, 2.0, None),
        ("x", "2024-01-05", 14.0, 8.0, 20.0, 0.0, 3.0)])
    got = [tuple(r)[1:] for r in weather.daily_weather_series(raw).orderBy("date").collect()]
    assert got == [
        (DAY(2024, 1, 1), True, 10.0, None, None, 0.0, 1.0), (DAY(2024, 1, 2), True, 11.0, 5.0, None, 2.0, 0.0),
        (DAY(2024, 1, 3), False, 12.0, 6.0, None, None, None), (DAY(2024, 1, 4), False, 13.0, 7.0, None, None, None),
        (DAY(2024, 1, 5), True, 14.0, 8.0, 20.0, 0.0, 3.0)]


def test_filling_gaps_never_reads_the_rest_of_a_series_anew(spark):
    plan = weather.daily_weather_series(observations(spark, []))._jdf.queryExecution().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_a_crossing_is_a_change_of_side(spark):
    # The close is level for 200 days, so the means are equal, then rises and falls.
    closes = [10.0] * 200 + [20.0] * 60 + [1.0] * 60
    start = DAY(2020, 1, 1)
    rows = [(f"{start + datetime.timedelta(i)}_{i}", "A", start + datetime.timedelta(i), c) for i, c in enumerate(closes)]
    got = charts.trend_crossings(spark.createDataFrame(rows, "id string, symbol string, date date, close_price double")).collect()
    mean = lambda i, n: sum(closes[i - n + 1 : i + 1]) / n
    fall = next(i for i in range(260, 320) if mean(i, 50) < mean(i, 200))
    assert [(r.id, r.signal) for r in got] == [(rows[fall][0], "down")]
    assert (got[0].ma_50, got[0].ma_200) == pytest.approx((mean(fall, 50), mean(fall, 200)))


def test_beta_pairs_returns_over_the_same_days(spark):
    prices = {"VNX": [100, 110, 99, 99, 198], "A": [10, 12, 9.6, 9.6, 28.8], "B": [5, None, 10, 20, 20], "C": [1, 1, 1, 1, 1]}
    rows = [(f"2024-01-0{i + 1}_{i}", s, DAY(2024, 1, i + 1), float(p)) for s, line in prices.items() for i, p in enumerate(line) if p]
    rows.append(("2024-01-01_9", "A", DAY(2024, 1, 1), 77.0))  # landed later: does not count
    clean = spark.createDataFrame(rows, "id string, symbol string, date date, adjusted_price double")
    got = {r.symbol: r for r in charts.index_beta(clean).collect()}
    # A gains twice what the index does, every day. B's second return spans two days and has no partner.
    assert (got["A"].days, got["A"].beta, got["A"].correlation) == (4, pytest.approx(2), pytest.approx(1))
    assert (got["B"].days, got["B"].beta, got["B"].correlation) == (2, pytest.approx(-1), pytest.approx(-1))
    assert (got["C"].days, got["C"].beta, got["C"].correlation) == (4, pytest.approx(0), None) and len(got) == 3


def test_an_audit_lists_every_fault(spark):
    good = dict(close_price=5.0, adjusted_price=5.0, open_price=5.0, high_price=6.0, low_price=4.0, matched_value=1.0,
                agreed_value=0.0, matched_volume=1, agreed_volume=0, change="", change_value=0.0, change_percent=0.0)
    changes = {"ok": {}, "zero": {"open_price": 0.0}, "less": {"agreed_volume": -1}, "swapped": {"high_price": 3.0},
               "nan": {"low_price": float("nan")}, "endless": {"matched_value": float("inf")}, "twin": {}}
    rows = [{"id": k, "symbol": "A", "date": DAY(2024, 1, 1 + i % 6), "loaded_at": AT} | good | c for i, (k, c) in enumerate(changes.items())]
    rows = [tuple(r[f] for f in QUOTES_STORE.fieldNames()) for r in rows]
    got = loads.audit_stored_quotes(spark.createDataFrame(rows, QUOTES_STORE)).collect()
    assert sorted((r.id, r.fault) for r in got) == [
        ("endless", "not_finite"), ("less", "negative_value"), ("nan", "not_finite"), ("ok", "repeated_day"),
        ("swapped", "close_out_of_range"), ("swapped", "high_below_low"), ("twin", "repeated_day"), ("zero", "zero_price")]


def test_a_share_chart_uses_stored_percentages(spark):
    rows = spark.createDataFrame([("A", "up"), ("A", None), ("A", "up"), ("B", "flat")], "symbol string, move string")
    assert set(map(tuple, quotes.share_chart(rows).collect())) == {("A", "up", 66.67), ("A", None, 33.33), ("B", "flat", 100.0)}
    stored = spark.createDataFrame([("A", "up", 12.5)], "symbol string, move string, Percent double")
    assert list(map(tuple, quotes.share_chart(stored).collect())) == [("A", "up", 12.5)]


def test_a_weather_search_is_exported_in_both_formats(spark, odd_dir, scratch):
    found = weather.search_weather_by_date_job(spark, odd_dir, contains="-07")
    expected = found.collect()
    assert expected
    assert_same_rows(exports.export_weather_search(spark, odd_dir, scratch, contains="-07").collect(), expected, "csv")
    assert_same_rows(read_json(spark, os.path.join(scratch, "json"), found.schema).collect(), expected, "json")


def test_a_load_needs_a_name_and_says_if_it_was_done_before(spark, odd_dir, scratch, capsys):
    with pytest.raises(SystemExit):
        jobs.main(["load_batches", odd_dir, scratch])
    first = jobs.run_load_batches(spark, odd_dir, scratch, "monday")
    assert "nothing was loaded" not in capsys.readouterr().out
    assert jobs.run_load_batches(spark, odd_dir, scratch, "monday") == first
    assert "nothing was loaded" in capsys.readouterr().out
