"""The job runner writes what each job promises."""

from __future__ import annotations

import glob
import os

from compare import assert_same_rows
from dailyseries import jobs
from dailyseries.plans import cleaning, loads, quotes
from dailyseries.sources.files import read_csv
from dailyseries.sources.tables import CLEAN_QUOTE, read_table


def test_report_written_as_single_sorted_file(spark, odd_dir, scratch):
    path = jobs.run_report(spark, "monthly_avg_close", odd_dir, scratch)
    assert len(glob.glob(os.path.join(path, "*.parquet"))) == 1
    rows = spark.read.parquet(path).collect()
    assert rows == quotes.monthly_avg_close_job(spark, odd_dir).collect()


def test_clean_quotes_outputs(spark, odd_dir, scratch):
    jobs.run_clean_quotes(spark, odd_dir, scratch)
    raw = read_table(spark, odd_dir, "quotes_raw")
    clean = cleaning.clean_quotes(raw).collect()
    assert_same_rows(spark.read.parquet(os.path.join(scratch, "clean_quotes")).collect(), clean, "parquet")
    assert_same_rows(read_csv(spark, os.path.join(scratch, "clean_quotes_csv"), CLEAN_QUOTE).collect(), clean, "csv")
    rejected = spark.read.parquet(os.path.join(scratch, "rejected_quotes"))
    assert rejected.count() + len(clean) == raw.count()


def test_load_batches_versions_and_counts(spark, odd_dir, scratch):
    counts = jobs.run_load_batches(spark, odd_dir, scratch, "v1")
    batches = read_table(spark, odd_dir, "quote_loads")
    assert counts["accepted"] + counts["skipped"] == batches.count()
    assert counts["accepted"] == loads.coerce_quote_loads(batches).count()
    written = spark.read.parquet(os.path.join(scratch, "store", "v1")).collect()
    assert_same_rows(written, loads.load_quote_batches_job(spark, odd_dir).collect(), "store")
