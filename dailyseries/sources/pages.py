"""Landed price-history API pages and the records inside them.

A page payload is ``{"Data": {"TotalCount": n, "Data": [record, ...]}}``.
Record fields are read as text: a JSON string as it is, a JSON number as the
literal text the payload carries (``103958375000.0`` stays that way rather
than becoming ``1.03958375E11``), and an absent field or null as NULL.

Spark's JSON reader re-prints a number it reads into a STRING field, so
before parsing, every number token outside a string is wrapped in quotes. A
single regular expression walks the payload matching either a whole JSON
string (kept as it is) or a number (marked), so digits inside strings are never
touched. The mark is U+0001, which valid JSON cannot carry unescaped; a payload
that contains it is not valid JSON and is treated as unreadable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyseries.sources.tables import QUOTE_FIELDS

RECORD = T.StructType([T.StructField(f, T.StringType(), True) for f in QUOTE_FIELDS])
CORRUPT = "_corrupt"
PAGE = T.StructType(
    [
        T.StructField("Data", T.StructType([T.StructField("Data", T.ArrayType(RECORD), True)]), True),
        T.StructField(CORRUPT, T.StringType(), True),
    ]
)
WRAPPED = T.StructType(
    [
        T.StructField("page", T.StructType([PAGE["Data"]]), True),
        T.StructField("end", T.StringType(), True),
        T.StructField(CORRUPT, T.StringType(), True),
    ]
)
# A page without records can hold an empty array where the inner object should be.
EMPTY = "page struct<Data: array<string>>, end string"
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# A whole JSON string (possessive, so long strings do not recurse), or a valid number.
_TOKEN = r'("(?:[^"\\]++|\\.)*+")|(?<![\w.+-])(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?![\w.+-])'
_MARK = "\u0001"
# Every number outside strings starts like this; text without a match is left as it is.
_MAYBE = r"(?:^|[:,\[])\s*-?\d|" + _MARK


def numbers_as_strings(payload: Column) -> Column:
    """The payload with every number token outside strings quoted."""
    marked = F.regexp_replace(payload, _TOKEN, f"$1{_MARK}$2{_MARK}")
    strings_unmarked = F.regexp_replace(marked, _MARK + _MARK, "")
    quoted = F.regexp_replace(strings_unmarked, _MARK, '"')
    return F.when(payload.rlike(_MAYBE), quoted).otherwise(payload)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_payload(payload: Column) -> Column:
    """Struct ``{Data: {Data: array<record>}, _corrupt}``; NULL for a NULL payload.

    ``_corrupt`` holds the text of a payload that is not readable JSON of that
    shape.
    """
    # Inside an object, text after the payload is an error instead of being ignored.
    text = F.concat(F.lit('{"page":'), numbers_as_strings(payload), F.lit(',"end":"end"}'))

    def page(text: Column, wrapped: Column) -> Column:
        broken = wrapped[CORRUPT].isNotNull() | wrapped["page"].isNull() | wrapped["end"].isNull()
        return F.struct(wrapped["page"]["Data"].alias("Data"), F.when(broken, text).alias(CORRUPT))

    parsed = _once(text, lambda t: _once(F.from_json(t, WRAPPED, PARSE_OPTIONS), lambda w: page(t, w)))
    return F.when(payload.isNull(), F.lit(None)).when(~payload.contains(_MARK), parsed).otherwise(
        F.struct(F.lit(None).cast(PAGE["Data"].dataType).alias("Data"), payload.alias(CORRUPT))
    )


def readable(parsed: Column) -> Column:
    """Whether the payload parsed as JSON of the page shape."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def records(parsed: Column) -> Column:
    """The page's record array (NULL when absent)."""
    return parsed["Data"]["Data"]


def is_good(parsed: Column) -> Column:
    """A page is good when it parsed and its record array is non-empty."""
    return F.coalesce(readable(parsed) & (F.size(records(parsed)) > 0), F.lit(False))


def is_proper_end(parsed: Column) -> Column:
    """A proper last page: readable, with Data or Data.Data NULL or empty."""
    recs = records(parsed)
    ended = readable(parsed) & (recs.isNull() | (F.size(recs) == 0))
    empty = F.from_json(parsed[CORRUPT], EMPTY)
    return F.coalesce(ended, F.lit(False)) | F.coalesce(
        (F.size(empty["page"]["Data"]) == 0) & empty["end"].isNotNull(), F.lit(False)
    )


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per crawl and page number.

    Identical repeats count once; of differing rows, the one with the latest
    ``fetched_at`` wins, then the greatest payload text.
    """
    cols = ["symbol", "fetched_at", "payload"]
    row = F.struct(*[F.col(c) for c in cols])
    return (
        pages.groupBy("crawl_id", "page_index")
        .agg(F.max_by(row, F.struct("fetched_at", "payload")).alias("_p"))
        .select("crawl_id", "page_index", *[F.col(f"_p.{c}").alias(c) for c in cols])
    )
