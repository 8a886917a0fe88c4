"""Declared schemas of the landed and stored tables, and their readers.

Tables live as ``<data_dir>/<name>.parquet``. Reading with a declared schema
fixes the column types and order instead of trusting whatever a writer produced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw quote fields, in the order the price-history API sends them: trading day,
# close, adjusted close, change text, matched volume, matched value, negotiated
# volume, negotiated value, open, high, low.
QUOTE_FIELDS = [
    "Ngay",
    "GiaDongCua",
    "GiaDieuChinh",
    "ThayDoi",
    "KhoiLuongKhopLenh",
    "GiaTriKhopLenh",
    "KLThoaThuan",
    "GtThoaThuan",
    "GiaMoCua",
    "GiaCaoNhat",
    "GiaThapNhat",
]

# Raw field -> clean column name.
CLEAN_NAMES = {
    "GiaDongCua": "close_price",
    "GiaDieuChinh": "adjusted_price",
    "ThayDoi": "change",
    "KhoiLuongKhopLenh": "matched_volume",
    "GiaTriKhopLenh": "matched_value",
    "KLThoaThuan": "agreed_volume",
    "GtThoaThuan": "agreed_value",
    "GiaMoCua": "open_price",
    "GiaCaoNhat": "high_price",
    "GiaThapNhat": "low_price",
}

# The nine measures the cleaner validates: prices and values are decimals,
# the two volumes integers.
DECIMAL_FIELDS = [
    "GiaDongCua",
    "GiaDieuChinh",
    "GiaMoCua",
    "GiaCaoNhat",
    "GiaThapNhat",
    "GiaTriKhopLenh",
    "GtThoaThuan",
]
INTEGER_FIELDS = ["KhoiLuongKhopLenh", "KLThoaThuan"]

# Weather measures: the five the jobs use and the five they drop.
WEATHER_MEASURES = ["tavg", "tmin", "tmax", "prcp", "wspd"]
WEATHER_UNUSED = ["snow", "wdir", "wpgt", "tsun", "pres"]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS, DT = T.TimestampType(), T.DateType()

QUOTES_RAW = _struct(
    ("source_pos", L), ("symbol", S), ("fetched_at", TS), *[(f, S) for f in QUOTE_FIELDS]
)
QUOTE_PAGES = _struct(
    ("crawl_id", L), ("symbol", S), ("page_index", I), ("fetched_at", TS), ("payload", S)
)
# Responses of crawls that land over days or weeks; read by a stream only.
PAGE_LANDINGS = _struct(("landing_id", L), *[(f.name, f.dataType) for f in QUOTE_PAGES.fields])
WEATHER_RAW = _struct(
    ("station", S),
    ("time", S),
    *[(m, D) for m in WEATHER_MEASURES + WEATHER_UNUSED],
    ("fetched_at", TS),
)
STATIONS = _struct(
    ("station", S),
    ("name", S),
    ("country", S),
    ("region", S),
    ("latitude", D),
    ("longitude", D),
    ("elevation", D),
    ("timezone", S),
    ("daily_start", DT),
    ("daily_end", DT),
)
# Columns of a clean quote, in output order.
CLEAN_QUOTE = _struct(
    ("id", S),
    ("symbol", S),
    ("date", DT),
    ("close_price", D),
    ("adjusted_price", D),
    ("change", S),
    ("change_value", D),
    ("change_percent", D),
    ("matched_volume", L),
    ("matched_value", D),
    ("agreed_volume", L),
    ("agreed_value", D),
    ("open_price", D),
    ("high_price", D),
    ("low_price", D),
)
QUOTES_STORE = T.StructType(CLEAN_QUOTE.fields + [T.StructField("loaded_at", TS, True)])
STORE_MEASURES = [f.name for f in CLEAN_QUOTE.fields[3:]]
QUOTE_LOADS = _struct(
    ("batch_id", L),
    ("line_no", L),
    ("id", S),
    ("symbol", S),
    ("date", S),
    *[(m, S) for m in STORE_MEASURES],
    ("loaded_at", TS),
)
CLEAN_WEATHER = _struct(("station", S), ("time", S), *[(m, D) for m in WEATHER_MEASURES])

SCHEMAS: dict[str, T.StructType] = {
    "quotes_raw": QUOTES_RAW,
    "quote_pages": QUOTE_PAGES,
    "weather_raw": WEATHER_RAW,
    "stations": STATIONS,
    "quotes_store": QUOTES_STORE,
    "quote_loads": QUOTE_LOADS,
}
TABLE_NAMES = list(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Path of a table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the landed or stored tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
