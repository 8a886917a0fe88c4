"""Streams fed in several files, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import datetime
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from dailyseries.plans.cleaning import clean_quotes, rejected_quotes
from dailyseries.plans.ingest import flatten_pages
from dailyseries.plans.loads import load_quote_batches
from dailyseries.plans.weather import clean_weather, weekly_rainfall
from dailyseries.sources.tables import PAGE_LANDINGS, QUOTE_FIELDS, SCHEMAS, read_table
from dailyseries.streaming import history
from dailyseries.streaming import loads as sloads
from dailyseries.streaming import pages as spages
from dailyseries.streaming import quotes as squotes
from dailyseries.streaming import weather as sweather
from dailyseries.streaming.common import read_stream, run_available
from dailyseries.streaming.kept import KeptTables


def land_in_parts(df, order_col, parts, folder, reverse=False):
    """Write ``df`` as ``parts`` files, one per range of ``order_col``, in landing order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order_col)))
    names = []
    for i in range(1, parts + 1):
        name = os.path.join(folder, f"part{(parts - i) if reverse else i:03d}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(name)
        names.append(name)
    return names


def files(folder):
    return {f for f in glob.glob(os.path.join(folder, "*", "*.parquet"))}


def run_in_two_starts(spark, name, parts, root, start):
    """Feed the first half of the files, stop, then the rest, restarting from the checkpoint."""
    source = os.path.join(root, "source")
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    glob = os.path.join(source, "part*", "*.parquet")
    os.makedirs(source, exist_ok=True)
    half = len(parts) // 2
    for p in parts[:half]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    run_available(start(read_stream(spark, glob, SCHEMAS[name], 1), out, checkpoint))
    for p in parts[half:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    run_available(start(read_stream(spark, glob, SCHEMAS[name], 1), out, checkpoint))
    return out


def test_stream_clean_quotes_restart(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "quotes_raw")
    parts = land_in_parts(raw, "source_pos", 4, str(tmp_path / "landing"))
    out = run_in_two_starts(spark, "quotes_raw", parts, str(tmp_path / "run"), squotes.start_clean_quotes)
    assert_same_rows(squotes.clean_quotes_output(spark, out).collect(), clean_quotes(raw).collect(), "clean")
    assert_same_rows(squotes.rejected_quotes_output(spark, out).collect(), rejected_quotes(raw).collect(), "rejected")


def test_stream_flatten_pages_out_of_order(spark, odd_dir, tmp_path):
    pages = read_table(spark, odd_dir, "quote_pages")
    parts = land_in_parts(pages, "page_index", 4, str(tmp_path / "landing"), reverse=True)
    out = run_in_two_starts(spark, "quote_pages", sorted(parts), str(tmp_path / "run"), spages.start_flatten_quote_pages)
    assert_same_rows(spages.flattened_output(spark, out).collect(), flatten_pages(pages).collect(), "flatten")


def test_stream_loads_apply_in_batch_order(spark, odd_dir, tmp_path):
    loads = read_table(spark, odd_dir, "quote_loads")
    store = read_table(spark, odd_dir, "quotes_store")
    parts = land_in_parts(loads, "batch_id", 4, str(tmp_path / "landing"), reverse=True)
    start = lambda stream, out, checkpoint: sloads.start_quote_loads_upsert(stream, store, out, checkpoint)
    out = run_in_two_starts(spark, "quote_loads", sorted(parts), str(tmp_path / "run"), start)
    assert_same_rows(sloads.current_store(spark, out).collect(), load_quote_batches(store, loads).collect(), "store")


def test_stream_weather_restart(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "weather_raw")
    parts = land_in_parts(raw, "fetched_at", 4, str(tmp_path / "landing"))
    out = run_in_two_starts(spark, "weather_raw", parts, str(tmp_path / "clean"), sweather.start_clean_weather)
    assert_same_rows(sweather.clean_weather_output(spark, out).collect(), clean_weather(raw).collect(), "clean")
    parts = land_in_parts(raw, "fetched_at", 4, str(tmp_path / "landing2"))
    out = run_in_two_starts(spark, "weather_raw", parts, str(tmp_path / "weekly"), sweather.start_weekly_rainfall)
    assert_same_rows(sweather.weekly_rainfall_output(spark, out).collect(), weekly_rainfall(clean_weather(raw)).collect(), "weekly")


def test_a_load_batch_rewrites_only_what_it_touches_and_survives_a_stop(spark, odd_dir, scratch, monkeypatch):
    store, loads = read_table(spark, odd_dir, "quotes_store"), read_table(spark, odd_dir, "quote_loads")
    few = loads.where("id is not null").orderBy("batch_id", "line_no").limit(2).collect()
    few = spark.createDataFrame(few, loads.schema)
    sloads.apply_load_lines(loads.where("false"), 0, store, scratch)
    assert_same_rows(sloads.current_store(spark, scratch).collect(), store.collect())
    before = files(os.path.join(scratch, "store"))
    with monkeypatch.context() as broken:
        broken.setattr(KeptTables, "_replace", lambda *_: 1 / 0)  # the stop comes after the work is marked
        with pytest.raises(ZeroDivisionError):
            sloads.apply_load_lines(few, 1, store, scratch)
    for _ in range(2):
        sloads.apply_load_lines(few, 1, store, scratch)
        assert_same_rows(sloads.current_store(spark, scratch).collect(), load_quote_batches(store, few).collect())
    after = files(os.path.join(scratch, "store"))
    touched = {os.path.dirname(f) for f in before ^ after}
    assert 1 <= len(touched) <= 2 < len({os.path.dirname(f) for f in after})


def landing(number, crawl, page, days, hour=0):
    """A landed response; ``days`` maps day texts to closes, None is an unreadable page. Made up for the test."""
    records = [dict.fromkeys(QUOTE_FIELDS, "5") | {"Ngay": d, "GiaDongCua": c, "GiaCaoNhat": "9", "GiaThapNhat": "1"} for d, c in (days or {}).items()]
    payload = "<html>" if days is None else json.dumps({"Data": {"Data": records}})
    return number, crawl, "A", page, datetime.datetime(2024, 1, 1, hour), payload


def test_the_quote_history_waits_for_pages_and_takes_the_latest(spark, tmp_path):
    landings = [
        landing(1, 1, 2, {"02/01/2020": "3"}, 1),  # waits for page 1
        landing(2, 1, 1, None, 2),
        landing(3, 2, 1, {"2/1/2020": "4", "03/01/2020": "4", "3/1/2020": "5", "06/01/2020": "99"}, 3),
        landing(4, 1, 1, {"07/01/2020": "2", "bad": "2"}, 4),
        landing(5, 1, 2, {"02/01/2020": "7"}, 5),  # landed again, later than crawl 2
        landing(6, 1, 4, {"08/01/2020": "2"}, 6),  # page 3 never lands
        landing(7, 2, 1, {"03/01/2020": "6"}, 3),  # same time, greater landing_id
    ]
    day = datetime.date
    expected = [(day(2020, 1, 2), 7.0, 5), (day(2020, 1, 3), 6.0, 7), (day(2020, 1, 7), 2.0, 4)]
    frame = spark.createDataFrame(landings, PAGE_LANDINGS)
    for name, groups in {"one": [range(1, 8)], "each": [[i] for i in range(1, 8)], "back": [[7, 6, 5], [4, 3], [2, 1]]}.items():
        out = str(tmp_path / name)
        for number, group in enumerate(groups):
            history.history_batch(frame.where(F.col("landing_id").isin(list(group))), number, out)
        got = history.quote_history(spark, out).select("date", "close_price", "landing_id")
        assert sorted(map(tuple, got.collect())) == expected, name
        reasons = {(r.landing_id, r.place): r.reject_reason for r in history.rejected_records(spark, out).collect()}
        assert reasons == {(3, 3): "close_out_of_range", (4, 1): "invalid_date"}
