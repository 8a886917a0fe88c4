"""Exporting clean tables and search results as CSV and JSON for downstream tools.

The files are read back, so the returned frame is what a consumer of them gets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dailyseries.plans.cleaning import clean_quotes
from dailyseries.plans.quotes import search_quotes_by_date_job
from dailyseries.plans.weather import clean_weather, search_weather_by_date_job
from dailyseries.session import new_work_path
from dailyseries.sources.files import read_csv, read_json, write_csv, write_json
from dailyseries.sources.tables import CLEAN_QUOTE, CLEAN_WEATHER, read_table


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header at ``path`` and read it back."""
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


def export_json(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON records with explicit nulls at ``path`` and read it back."""
    write_json(df, path)
    return read_json(spark, path, df.schema)


def export_clean_quotes_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean quotes exported as CSV, as read back from the files."""
    clean = clean_quotes(read_table(spark, data_dir, "quotes_raw"))
    return export_csv(spark, clean.select(*CLEAN_QUOTE.fieldNames()), new_work_path(spark, "clean_quotes_csv"))


def export_clean_weather_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean weather exported as JSON records, as read back from the files."""
    clean = clean_weather(read_table(spark, data_dir, "weather_raw"))
    return export_json(spark, clean.select(*CLEAN_WEATHER.fieldNames()), new_work_path(spark, "clean_weather_json"))


def export_search(spark: SparkSession, found: DataFrame, out: str) -> DataFrame:
    """Write search results to ``out``/csv and ``out``/json in their order.

    The search runs once for both. Earlier files there are replaced. Returns the rows as
    read back from the CSV.
    """
    found = found.persist()
    try:
        write_json(found, os.path.join(out, "json"))
        return export_csv(spark, found, os.path.join(out, "csv"))
    finally:
        found.unpersist()


def export_quote_search(
    spark: SparkSession, data_dir: str, out: str, exact: str = "", contains: str = "06/2019"
) -> DataFrame:
    """Export the quotes whose day text matches, newest first."""
    return export_search(spark, search_quotes_by_date_job(spark, data_dir, exact, contains), out)


def export_weather_search(
    spark: SparkSession, data_dir: str, out: str, exact: str = "", contains: str = "2024-07"
) -> DataFrame:
    """Export the weather rows whose day text matches, newest first."""
    return export_search(spark, search_weather_by_date_job(spark, data_dir, exact, contains), out)


def export_quote_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quotes of June 2019 exported as CSV and JSON, as read back from the CSV."""
    return export_quote_search(spark, data_dir, new_work_path(spark, "quote_search"))


def export_weather_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather of July 2024 exported as CSV and JSON, as read back from the CSV."""
    return export_weather_search(spark, data_dir, new_work_path(spark, "weather_search"))
