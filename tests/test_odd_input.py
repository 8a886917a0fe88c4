"""Results on input that only just keeps its promises; expected values are worked out by hand."""

from __future__ import annotations

import json
import os

import pytest

from dailyseries.operators.correlation import pairwise_correlation
from dailyseries.operators.dedup import first_per_key
from dailyseries.operators.windows import trailing_means
from dailyseries.plans import explore, loads
from dailyseries.jobs import run_load_batches
from dailyseries.sources.files import read_csv_exports, read_json_array_files
from dailyseries.sources.pages import is_good, is_proper_end, parse_payload
from dailyseries.sources.tables import SCHEMAS, read_table
from pyspark.sql import functions as F
from pyspark.sql import types as T


def test_constant_columns_have_no_correlation(spark):
    rows = [(7.7, 28.3, float(i)) for i in range(50)]
    got = pairwise_correlation(spark.createDataFrame(rows, "a double, b double, c double").repartition(5), ["a", "b", "c"])
    corr = {(r.col_x, r.col_y): r["corr"] for r in got.collect()}
    assert corr.pop(("c", "c")) == 1.0
    assert set(corr.values()) == {None}


def test_positions_may_repeat_between_series(spark):
    rows = spark.createDataFrame([("A", "1", 0), ("A", "2", 1), ("B", "1", 0), ("B", "1", 1)], "s string, d string, p long")
    assert sorted(map(tuple, first_per_key(rows, ["s", "d"], "p").collect())) == [("A", "1", 0), ("A", "2", 1), ("B", "1", 0)]


def test_trailing_means_survive_a_huge_value(spark):
    rows = spark.createDataFrame([("A", i, v) for i, v in enumerate([1.0, 1e21, 3.0, 5.0])], "s string, i int, v double")
    got = {r.i: r.m_2 for r in trailing_means(rows, "v", [2], ["s"], [F.col("i")], "m_").collect()}
    assert got == {0: None, 1: 5e20, 2: 5e20, 3: 4.0}


@pytest.mark.parametrize(
    "payload, good, ended",
    [
        ('{"Data": {"Data": [{"Ngay": "01/02/2020", "GiaDongCua": 1.50}]}}', True, False),
        ('{"Data": {"Data": [{"Ngay": "01/02/2020"}]}}<html>', False, False),
        ('{"Data": {"Data": [{"GiaDongCua": 01}]}}', False, False),
        ('{"Data": {"Data": []}}', False, True),
        ('{"Data": null}', False, True),
        ('{"Data": []}', False, True),
        ("<html>", False, False),
        (None, False, False),
    ],
)
def test_pages_are_read_strictly(spark, payload, good, ended):
    page = spark.createDataFrame([(payload,)], "p string").select(parse_payload(F.col("p")).alias("x"))
    assert tuple(page.select(is_good(F.col("x")), is_proper_end(F.col("x"))).first()) == (good, ended)


def test_csv_columns_follow_each_header(spark, tmp_path):
    for name, text in (("A", "time,tavg,tmin\n2020-01-01,2,1\n"), ("B", "\ufefftime, tmin ,tavg\n2020-01-01,1,2\n")):
        os.makedirs(tmp_path / f"station={name}")
        (tmp_path / f"station={name}" / "x.csv").write_text(text, encoding="utf-8")
    schema = T.StructType([T.StructField("time", T.StringType()), T.StructField("tmin", T.DoubleType()), T.StructField("tavg", T.DoubleType())])
    got = read_csv_exports(spark, str(tmp_path), schema, "station")
    assert sorted(map(tuple, got.collect())) == [("A", "2020-01-01", 1.0, 2.0), ("B", "2020-01-01", 1.0, 2.0)]


def test_a_truncated_json_file_is_named(spark, tmp_path):
    os.makedirs(tmp_path / "symbol=C D")
    file = tmp_path / "symbol=C D" / "x.json"
    file.write_text('[{"a": "1"}, {"a": 2.0}]')
    got = read_json_array_files(spark, str(tmp_path), ["a"], "symbol")
    assert sorted(map(tuple, got.collect())) == [("C D", 0, "1"), ("C D", 1, "2.0")]
    file.write_text('[{"a": "1"}, {"a"')
    with pytest.raises(Exception, match="x.json"):
        read_json_array_files(spark, str(tmp_path), ["a"], "symbol").collect()


@pytest.mark.parametrize("indent", [None, 2, 4])
def test_json_arrays_are_split_between_records(spark, tmp_path, indent):
    # Made-up records whose texts look like the ends of records and arrays.
    texts = [f"{i} " + ("}, ]" if i % 3 else '\n    },\n    {"a": "\\"') + "é" * (i % 50) for i in range(400)]
    for symbol, rows in (("A", texts), ("B", texts[:1]), ("C", [])):
        os.makedirs(tmp_path / f"symbol={symbol}")
        text = json.dumps([{"a": x, "b": None} for x in rows], indent=indent, ensure_ascii=False)
        (tmp_path / f"symbol={symbol}" / "x.json").write_text("\ufeff" * (symbol == "A") + text + "\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1009")
    try:
        got = read_json_array_files(spark, str(tmp_path), ["a", "b"], "symbol")
        rows = got.collect()
        second = got.where("symbol = 'A' and file_pos = 1").select("a").collect()
        alone = got.where("symbol = 'B'").select("a").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, rows)) == [("A", i, x, None) for i, x in enumerate(texts)] + [("B", 0, texts[0], None)]
    assert [r.a for r in second] == [texts[1]] and [r.a for r in alone] == [texts[0]]


@pytest.mark.parametrize("end", ["", "\n    }", '\n    },', '\n    },\n    {\n        "a": "3"', "\n    }\n] x"])
def test_an_indented_json_file_that_stops_early_is_named(spark, tmp_path, end):
    os.makedirs(tmp_path / "symbol=A")
    (tmp_path / "symbol=A" / "x.json").write_text('[\n    {\n        "a": "1"\n    },\n    {\n        "a": "2"' + end)
    with pytest.raises(Exception, match="x.json"):
        read_json_array_files(spark, str(tmp_path), ["a"], "symbol").collect()


def test_unreadable_datasets_are_reported(spark, tmp_path):
    (tmp_path / "bad.parquet").write_text("not parquet")
    spark.range(3).write.parquet(str(tmp_path / "good.parquet"))
    got = explore.browse_tables(spark, {n: str(tmp_path / f"{n}.parquet") for n in ("bad", "good", "missing")})
    assert sorted(map(tuple, got.collect())) == [("bad", False, None, None), ("good", True, 3, 1), ("missing", False, None, None)]
    assert explore.browse_tables(spark, {"bad": str(tmp_path / "bad.parquet")}).first().readable is False


def test_a_preview_reads_without_a_shuffle(spark, odd_dir):
    plan = explore.preview_rows(read_table(spark, odd_dir, "quotes_raw"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_successive_loads_add_up(spark, odd_dir, tmp_path):
    run_load_batches(spark, odd_dir, str(tmp_path), "v1")
    run_load_batches(spark, odd_dir, str(tmp_path), "v2", previous="v1")
    stores = [spark.read.parquet(str(tmp_path / "store" / v)) for v in ("v1", "v2")]
    assert stores[0].exceptAll(stores[1]).isEmpty() and stores[1].exceptAll(stores[0]).isEmpty()
    skipped = spark.read.parquet(str(tmp_path / "skipped" / "v1"))
    assert skipped.count() == loads.skipped_quote_loads(read_table(spark, odd_dir, "quote_loads")).count() > 0


def test_a_skipped_line_names_its_first_fault(spark):
    names = [f.name for f in SCHEMAS["quote_loads"].fields]
    fine = dict.fromkeys(names) | {"batch_id": 1, "id": "a", "symbol": "A", "date": "2020-01-02"}
    lines = [{}, {"id": None, "date": "x"}, {"date": "2020-02-30"}, {"low_price": "abc", "open_price": " "}]
    rows = [tuple((fine | {"line_no": i} | line)[n] for n in names) for i, line in enumerate(lines)]
    got = loads.skipped_quote_loads(spark.createDataFrame(rows, SCHEMAS["quote_loads"]))
    assert sorted((r.line_no, r.failed_column, r.failed_text) for r in got.collect()) == [
        (1, "id", None), (2, "date", "2020-02-30"), (3, "open_price", " "),
    ]


def test_a_csv_export_without_a_declared_column_is_named(spark, tmp_path):
    for station, text in (("a", "day,rain\n1,2\n"), ("b", "day\n1\n")):
        (tmp_path / f"station={station}").mkdir()
        (tmp_path / f"station={station}" / "part.csv").write_text(text)
    schema = T.StructType([T.StructField("day", T.IntegerType()), T.StructField("rain", T.IntegerType())])
    with pytest.raises(ValueError, match="station=b/part.csv"):
        read_csv_exports(spark, str(tmp_path), schema, "station")
