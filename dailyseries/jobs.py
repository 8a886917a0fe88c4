"""Running the jobs end to end: read a landing folder, write each result.

``python -m dailyseries.jobs <job> <data_dir> <out_dir>`` runs one job.
Reports overwrite ``<out_dir>/<job>``; the small calendar reports are written
as a single file. The cleaning jobs also write their quarantine and the CSV
and JSON exports; the load and ingest jobs write the merged store as a new version.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dailyseries.plans import charts, cleaning, exports, ingest, loads, quotes, weather
from dailyseries.sources.files import write_csv, write_json, write_parquet
from dailyseries.sources.tables import SCHEMAS, read_table
from dailyseries.sources.versions import complete_versions, list_version, read_version, write_version

# Reports written as Parquet: name -> (job, single file).
REPORTS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], bool]] = {
    "monthly_avg_close": (quotes.monthly_avg_close_job, True),
    "yearly_close_extremes": (quotes.yearly_close_extremes_job, True),
    "move_share": (quotes.move_share_job, True),
    "weekly_volume": (quotes.weekly_volume_job, True),
    "yearly_close_extreme_dates": (quotes.yearly_close_extreme_dates_job, True),
    "monthly_temperature": (weather.monthly_temperature_job, True),
    "rain_share": (weather.rain_share_job, True),
    "weekly_rainfall": (weather.weekly_rainfall_job, True),
    "yearly_temperature_extreme_dates": (weather.yearly_temperature_extreme_dates_job, True),
    "yearly_temperature_extremes": (weather.yearly_temperature_extremes_job, True),
    "monthly_climatology": (weather.monthly_climatology_job, True),
    "quarterly_rain_share": (weather.quarterly_rain_share_job, True),
    "weather_latest_revision": (weather.weather_latest_revision_job, False),
    "moving_averages": (charts.moving_averages_job, False),
    "crawl_completeness": (ingest.crawl_completeness_job, False),
    "crawl_gap_report": (ingest.crawl_gap_report_job, False),
    "revised_quotes": (quotes.revised_quotes_job, False),
    "yearly_performance": (charts.yearly_performance_job, False),
    "trend_crossings": (charts.trend_crossings_job, False),
    "index_beta": (charts.index_beta_job, False),
    "dry_spells": (weather.dry_spells_job, False),
    "daily_weather_series": (weather.daily_weather_series_job, False),
    "audit_stored_quotes": (loads.audit_stored_quotes_job, False),
    "station_coverage": (weather.station_coverage_job, True),
    "weather_monthly_anomaly": (weather.weather_monthly_anomaly_job, False),
}


def run_report(spark: SparkSession, name: str, data_dir: str, out_dir: str) -> str:
    """Write one report under ``out_dir`` and return its folder."""
    job, single = REPORTS[name]
    path = os.path.join(out_dir, name)
    write_parquet(job(spark, data_dir), path, single_file=single)
    return path


def run_clean_quotes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Clean the raw quotes: clean rows as Parquet, CSV and JSON, rejects as quarantine.

    The judged rows are written once to the work folder and read back, so the
    clean and rejected outputs come from one evaluation.
    """
    raw = read_table(spark, data_dir, "quotes_raw")
    judged_path = os.path.join(out_dir, "_judged_quotes")
    write_parquet(cleaning.with_reject_reason(raw), judged_path)
    judged = spark.read.parquet(judged_path)
    accepted = judged.filter(judged[cleaning.REASON].isNull())
    clean = cleaning.to_clean_quotes(accepted)
    write_parquet(clean, os.path.join(out_dir, "clean_quotes"))
    write_csv(clean, os.path.join(out_dir, "clean_quotes_csv"))
    write_json(clean, os.path.join(out_dir, "clean_quotes_json"))
    rejected = judged.filter(judged[cleaning.REASON].isNotNull()).select(*raw.columns, cleaning.REASON)
    write_parquet(rejected, os.path.join(out_dir, "rejected_quotes"))
    write_parquet(cleaning.reject_counts(rejected), os.path.join(out_dir, "reject_counts"), single_file=True)


def run_clean_weather(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Clean the raw weather and write it as Parquet, in one folder per year, CSV and JSON."""
    clean = weather.clean_weather_job(spark, data_dir)
    path = os.path.join(out_dir, "clean_weather")
    weather.write_by_year(clean, path)
    clean = spark.read.schema(clean.schema).parquet(path).select(*clean.columns)
    write_csv(clean, os.path.join(out_dir, "clean_weather_csv"))
    write_json(clean, os.path.join(out_dir, "clean_weather_json"))


def run_load_batches(
    spark: SparkSession, data_dir: str, out_dir: str, version: str, previous: str | None = None
) -> dict[str, int]:
    """Upsert the landed load batches; write the new store as ``store/<version>``.

    See :func:`dailyseries.plans.loads.apply_load_batches`. Returns the accepted and
    skipped line counts.
    """
    if version in complete_versions(spark, out_dir):
        print(f"version {version} is complete already; nothing was loaded, its counts follow")
    store, batches = read_table(spark, data_dir, "quotes_store"), read_table(spark, data_dir, "quote_loads")
    log = loads.apply_load_batches(store, batches, out_dir, version, previous)
    counts = log.agg({"accepted": "sum", "skipped": "sum"}).first()
    return {"accepted": int(counts[0] or 0), "skipped": int(counts[1] or 0)}


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str, version: str) -> None:
    """Flatten and clean the landed crawls and upsert them into the newest stored version.

    The judged records are written once; those rejected go to ``rejected/<version>``
    with their reason. The version counts as complete last, so a run that stopped is
    repeated whole and a finished one is not applied again.
    """
    complete = complete_versions(spark, out_dir)
    if version in complete:
        print(f"version {version} is complete already; nothing was ingested")
        return
    if complete:
        store = read_version(spark, out_dir, complete[-1], SCHEMAS["quotes_store"])
    else:
        store = read_table(spark, data_dir, "quotes_store")
    flat = ingest.flatten_pages(read_table(spark, data_dir, "quote_pages"), with_fetched_at=True)
    flat_path = os.path.join(out_dir, "landed", version)
    write_parquet(flat, flat_path)
    clean, rejected = ingest.clean_crawls(spark.read.schema(flat.schema).parquet(flat_path))
    write_parquet(rejected.select(*flat.columns, cleaning.REASON), os.path.join(out_dir, "rejected", version))
    write_version(ingest.upsert_clean_crawls(store, clean), out_dir, version)
    list_version(spark, out_dir, version)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=[*REPORTS, "clean_quotes", "clean_weather", "load_batches", "ingest", "search"])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--version", help="name of the store version that load_batches and ingest write; each load needs its own")
    parser.add_argument("--previous", help="store version load_batches starts from; default: the newest")
    parser.add_argument("--contains", default="", help="day text the search job looks for, such as 06/2019 or 2024-07")
    parser.add_argument("--table", choices=["quotes", "weather"], default="quotes", help="what the search job searches")
    args = parser.parse_args(argv)
    if args.job in ("load_batches", "ingest") and not args.version:
        parser.error(f"{args.job} needs --version, a name no earlier load had")
    from dailyseries.session import build_session

    spark = build_session(f"dailyseries-{args.job}")
    if args.job == "clean_quotes":
        run_clean_quotes(spark, args.data_dir, args.out_dir)
    elif args.job == "clean_weather":
        run_clean_weather(spark, args.data_dir, args.out_dir)
    elif args.job == "load_batches":
        print(run_load_batches(spark, args.data_dir, args.out_dir, args.version, args.previous))
    elif args.job == "ingest":
        run_ingest(spark, args.data_dir, args.out_dir, args.version)
    elif args.job == "search":
        search = exports.export_quote_search if args.table == "quotes" else exports.export_weather_search
        search(spark, args.data_dir, args.out_dir, contains=args.contains)
    else:
        print(run_report(spark, args.job, args.data_dir, args.out_dir))


if __name__ == "__main__":
    main()
