"""Cleaning landed quote records: deduplicate, validate, parse and rename.

Each series (a symbol's landed history, or one crawl) is taken in landing
order. A record is rejected for the first rule it fails, in this order:

1. ``duplicate_date``: an earlier record of the series has the identical
   non-NULL day text, whatever became of that record. Deduplication compares
   raw text, so ``2/1/2020`` and ``02/01/2020`` are different days here.
2. ``invalid_date``: the day text is not a real day/month/year date.
3. ``invalid_number``: one of the nine measures is missing, a price or value is
   not a finite decimal numeral, or a volume is not an integer numeral.
4. ``negative_value``: one of the nine measures is below zero.
5. ``high_below_low``: the high is below the low.
6. ``close_out_of_range``: the close lies outside [low, high].

The open and the change text are never checked. Accepted records become clean
quotes with an id of ``<yyyy-MM-dd>_<position>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.functions import (
    change_parts,
    day_first_date,
    decimal_number,
    integer_number,
)
from dailyseries.operators.dedup import FIRST_FLAG, first_per_key, flag_first_per_key
from dailyseries.plans.duckdb_sql import day_first, integer, num
from dailyseries.sources.tables import (
    CLEAN_NAMES,
    CLEAN_QUOTE,
    DECIMAL_FIELDS,
    INTEGER_FIELDS,
    read_table,
)

# Reject reasons, in the order the rules are checked.
REJECT_REASONS = [
    "duplicate_date",
    "invalid_date",
    "invalid_number",
    "negative_value",
    "high_below_low",
    "close_out_of_range",
]
REASON = "reject_reason"

# Reference SQL (DuckDB) for the quarantine, the clean table and the counts.
_NUM = {f: (integer(f) if f in INTEGER_FIELDS else num(f)) for f in DECIMAL_FIELDS + INTEGER_FIELDS}
_ANY_MISSING = " OR ".join(f"{e} IS NULL" for e in _NUM.values())
_ANY_NEGATIVE = " OR ".join(f"{e} < 0" for e in _NUM.values())
_JUDGED_SQL = f"""
SELECT *, CASE
    WHEN Ngay IS NOT NULL AND row_number() OVER (PARTITION BY symbol, Ngay ORDER BY source_pos) > 1 THEN 'duplicate_date'
    WHEN {day_first('Ngay')} IS NULL THEN 'invalid_date'
    WHEN {_ANY_MISSING} THEN 'invalid_number'
    WHEN {_ANY_NEGATIVE} THEN 'negative_value'
    WHEN {_NUM['GiaCaoNhat']} < {_NUM['GiaThapNhat']} THEN 'high_below_low'
    WHEN {_NUM['GiaDongCua']} < {_NUM['GiaThapNhat']} OR {_NUM['GiaDongCua']} > {_NUM['GiaCaoNhat']} THEN 'close_out_of_range'
  END AS reject_reason
FROM quotes_raw"""
_CHANGE_RE = r"^([+-]?\d+(?:\.\d+)?)\(([+-]?\d+(?:\.\d+)?) %\)"

REJECTED_QUOTES_SQL = f"SELECT * FROM ({_JUDGED_SQL}) WHERE reject_reason IS NOT NULL"

REJECT_COUNTS_SQL = f"""
SELECT symbol, reject_reason, count(*) AS rows
FROM ({_JUDGED_SQL}) WHERE reject_reason IS NOT NULL GROUP BY 1, 2"""

CLEAN_QUOTES_SQL = f"""
SELECT strftime({day_first('Ngay')}, '%Y-%m-%d') || '_' || CAST(source_pos AS VARCHAR) AS id, symbol,
       {day_first('Ngay')} AS date, {_NUM['GiaDongCua']} AS close_price, {_NUM['GiaDieuChinh']} AS adjusted_price,
       ThayDoi AS change,
       CASE WHEN regexp_matches(ThayDoi, '{_CHANGE_RE}') THEN CAST(regexp_extract(ThayDoi, '{_CHANGE_RE}', 1) AS DOUBLE) ELSE 0.0 END AS change_value,
       CASE WHEN regexp_matches(ThayDoi, '{_CHANGE_RE}') THEN CAST(regexp_extract(ThayDoi, '{_CHANGE_RE}', 2) AS DOUBLE) ELSE 0.0 END AS change_percent,
       {_NUM['KhoiLuongKhopLenh']} AS matched_volume, {_NUM['GiaTriKhopLenh']} AS matched_value,
       {_NUM['KLThoaThuan']} AS agreed_volume, {_NUM['GtThoaThuan']} AS agreed_value,
       {_NUM['GiaMoCua']} AS open_price, {_NUM['GiaCaoNhat']} AS high_price, {_NUM['GiaThapNhat']} AS low_price
FROM ({_JUDGED_SQL}) WHERE reject_reason IS NULL"""

FIRST_RECORD_PER_DAY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, Ngay ORDER BY source_pos) AS rn FROM quotes_raw)
WHERE Ngay IS NULL OR rn = 1"""


def _parsed(field: str):
    return integer_number(field) if field in INTEGER_FIELDS else decimal_number(field)


_PARSED = "_v_"


def _parsed_col(field: str):
    return F.col(_PARSED + field)


def with_parsed_fields(raw: DataFrame) -> DataFrame:
    """Add each measure parsed once (``_v_<field>``) and the parsed day (``_v_date``)."""
    return raw.select(
        "*",
        day_first_date("Ngay").alias(_PARSED + "date"),
        *[_parsed(f).alias(_PARSED + f) for f in DECIMAL_FIELDS + INTEGER_FIELDS],
    )


def broken_rule() -> Column:
    """The first rule but the one on repeated days that a parsed record breaks, or NULL."""
    measures = DECIMAL_FIELDS + INTEGER_FIELDS
    any_missing = reduce(lambda a, b: a | b, [_parsed_col(f).isNull() for f in measures])
    any_negative = reduce(lambda a, b: a | b, [_parsed_col(f) < 0 for f in measures])
    close, high, low = _parsed_col("GiaDongCua"), _parsed_col("GiaCaoNhat"), _parsed_col("GiaThapNhat")
    return (
        F.when(_parsed_col("date").isNull(), F.lit("invalid_date"))
        .when(any_missing, F.lit("invalid_number"))
        .when(any_negative, F.lit("negative_value"))
        .when(high < low, F.lit("high_below_low"))
        .when((close < low) | (close > high), F.lit("close_out_of_range"))
    )


def with_reject_reason(
    raw: DataFrame,
    keys: Sequence[str] = ("symbol",),
    position: str = "source_pos",
    seen: DataFrame | None = None,
) -> DataFrame:
    """Add ``reject_reason``: the first rule the record fails, NULL if it passes.

    ``position`` orders records within the series and must be unique.
    ``seen`` holds ``(keys..., Ngay)`` day texts met in earlier input, such as
    earlier batches of a stream; a record with such a day text is a duplicate.
    The parsed fields (``_v_*``) are kept for :func:`to_clean_quotes`. They
    are computed before the shuffle of the deduplication join, so later
    filters on the reason refer to stored values instead of repeating the
    parsing.
    """
    flagged = flag_first_per_key(with_parsed_fields(raw), [*keys, "Ngay"], position, seen)
    duplicate = F.when(F.col(FIRST_FLAG) == F.lit(False), F.lit("duplicate_date"))
    return flagged.withColumn(REASON, F.coalesce(duplicate, broken_rule())).drop(FIRST_FLAG)


def rejected_quotes(
    raw: DataFrame, keys: Sequence[str] = ("symbol",), position: str = "source_pos"
) -> DataFrame:
    """Rejected records with all their columns and ``reject_reason``."""
    judged = with_reject_reason(raw, keys, position)
    return judged.filter(F.col(REASON).isNotNull()).select(*raw.columns, REASON)


def to_clean_quotes(
    accepted: DataFrame, position: str = "source_pos", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse and rename accepted records into clean quote columns.

    Columns named in ``keep`` are carried after the clean columns. Fields
    already parsed by :func:`with_reject_reason` are reused.
    """
    if _PARSED + "date" not in accepted.columns:
        accepted = with_parsed_fields(accepted)
    date = _parsed_col("date")
    value, percent = change_parts("ThayDoi")
    clean = {
        "id": F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("_"), F.col(position).cast("string")),
        "symbol": F.col("symbol"),
        "date": date,
        "change": F.col("ThayDoi"),
        "change_value": value,
        "change_percent": percent,
    }
    for raw_name, name in CLEAN_NAMES.items():
        if name not in clean:
            clean[name] = _parsed_col(raw_name)
    return accepted.select(
        *[clean[f.name].cast(f.dataType).alias(f.name) for f in CLEAN_QUOTE.fields], *keep
    )


def clean_quotes(
    raw: DataFrame, keys: Sequence[str] = ("symbol",), position: str = "source_pos"
) -> DataFrame:
    """Clean quotes: every record that no rule rejects, parsed and renamed."""
    judged = with_reject_reason(raw, keys, position)
    return to_clean_quotes(judged.filter(F.col(REASON).isNull()), position)


def reject_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per symbol and reason, a data-quality report per landing."""
    return rejected.groupBy("symbol", REASON).agg(F.count(F.lit(1)).alias("rows"))


def first_record_per_day(raw: DataFrame) -> DataFrame:
    """Per symbol, the first landed record of each raw day text; NULL days all kept."""
    return first_per_key(raw, ["symbol", "Ngay"], "source_pos")


# Jobs over a data folder.


def rejected_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of raw quote rows the cleaner rejects, with the first failed rule."""
    return rejected_quotes(read_table(spark, data_dir, "quotes_raw"))


def clean_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean quote table built from the landed raw quotes."""
    return clean_quotes(read_table(spark, data_dir, "quotes_raw"))


def reject_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw quote rows per symbol and reason."""
    return reject_counts(rejected_quotes_job(spark, data_dir))


def first_record_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quotes without repeated day texts, the first landed record kept."""
    return first_record_per_day(read_table(spark, data_dir, "quotes_raw"))
