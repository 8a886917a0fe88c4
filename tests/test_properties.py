"""Invariants: nothing lost in cleaning, partitioning does not change results,
keyed runs equal per-series runs, and plans stay on the JVM."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows
from dailyseries.plans import charts, cleaning, ingest, loads, quotes, weather
from dailyseries.sources.tables import read_table


def test_clean_plus_rejected_is_input(spark, odd_dir):
    raw = read_table(spark, odd_dir, "quotes_raw")
    clean = cleaning.clean_quotes(raw)
    rejected = cleaning.rejected_quotes(raw)
    assert clean.count() + rejected.count() == raw.count()
    ids = clean.select(F.substring_index("id", "_", -1).cast("bigint").alias("source_pos"))
    both = ids.unionByName(rejected.select("source_pos"))
    assert both.distinct().count() == raw.count()


def test_repartitioning_changes_nothing(spark, odd_dir):
    raw = read_table(spark, odd_dir, "quotes_raw")
    shuffled = raw.repartition(37, "fetched_at")
    for fn in (quotes.monthly_avg_close, quotes.weekly_volume, quotes.move_share, cleaning.clean_quotes):
        assert_same_rows(fn(shuffled).collect(), fn(raw).collect(), fn.__name__)
    w = read_table(spark, odd_dir, "weather_raw")
    # Decimal sums do not depend on row order, so the doubles are identical.
    assert sorted(map(tuple, weather.weekly_rainfall(weather.clean_weather(w.repartition(13))).collect()), key=str) == sorted(
        map(tuple, weather.weekly_rainfall(weather.clean_weather(w)).collect()), key=str
    )


def test_keyed_run_equals_per_series_runs(spark, odd_dir):
    raw = read_table(spark, odd_dir, "quotes_raw")
    whole = quotes.monthly_avg_close(raw).collect()
    symbols = [r.symbol for r in raw.select("symbol").distinct().collect()]
    parts = []
    for s in symbols[:3]:
        parts += quotes.monthly_avg_close(raw.filter(F.col("symbol") == s)).collect()
    assert_same_rows(parts, [r for r in whole if r.symbol in symbols[:3]], "per series")


def test_idempotent_cleaning_and_load(spark, odd_dir):
    w = weather.clean_weather(read_table(spark, odd_dir, "weather_raw"))
    store = read_table(spark, odd_dir, "quotes_store")
    batches = read_table(spark, odd_dir, "quote_loads")
    once = loads.load_quote_batches(store, batches)
    twice = loads.load_quote_batches(once, batches)
    assert_same_rows(twice.collect(), once.collect(), "replay")
    assert w.count() == read_table(spark, odd_dir, "weather_raw").count()


def test_plans_have_no_python_evaluation(spark, odd_dir):
    jobs = [
        quotes.monthly_avg_close_job, quotes.move_share_job, quotes.weekly_volume_job,
        quotes.yearly_close_extreme_dates_job, cleaning.clean_quotes_job, cleaning.rejected_quotes_job,
        weather.clean_weather_job, weather.weather_correlation_matrix_job, weather.weather_latest_revision_job,
        loads.load_quote_batches_job, ingest.flatten_quote_pages_job, ingest.land_clean_load_quotes_job,
        charts.moving_averages_job,
    ]
    for job in jobs:
        plan = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "InPandas" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, odd_dir):
    plan = quotes.monthly_avg_close_job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<symbol:string,Ngay:string,GiaDongCua:string>" in plan
