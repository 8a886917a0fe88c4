"""Reading landed files and writing results.

Landed quote files are multi-line JSON arrays, one per series; landed weather
exports are CSV files with a header, one per station. The series key comes from
the file's folder (``<key>=<value>/``), as Spark lays out partitioned output.

Writers keep what a round trip needs: CSV keeps leading and trailing spaces
and tells NULL (empty field) from empty text (``""``); JSON writes NULL fields
out instead of omitting them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyseries.sources.pages import numbers_as_strings

BOM = "﻿"
# Up to this many files, one small row per block of them (128 MB by default) is broadcast.
BROADCAST_FILES = 100_000


def _series_key(key: str, file: str = "_metadata.file_path") -> F.Column:
    """The value of the ``<key>=<value>`` folder in a row's file path."""
    return F.url_decode(F.regexp_extract(F.col(file), f"/{key}=([^/]+)/", 1))


def read_json_array_files(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    key: str,
    position: str = "file_pos",
    indent: int = 4,
) -> DataFrame:
    """One row per record of JSON array files: ``key``, ``position``, ``fields``.

    Files are split over tasks between records: a line break, ``indent`` spaces and
    ``},`` end a record, as JSON text has no line breaks inside strings. An array
    written without such lines is read whole by one task. Records are parsed with a
    declared schema of STRING fields, number tokens keep their literal text, and a
    leading byte-order mark is dropped. ``position`` is the record's 0-based index in
    its array. A file that is not a complete array of records fails the job with its
    name; one without any bytes has no records.
    """
    pieces = spark.read.text(path, lineSep="\n" + " " * indent + "},").select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    # Pieces of one block have consecutive ids, so counts per block give every position.
    closes = F.rtrim("value", F.lit(" \r\n\t")).endswith("]")
    blocks = pieces.groupBy("_file", "_block").agg(
        F.min("_id").alias("_first"), F.count("*").alias("_count"), F.max_by(closes, "_id").alias("_closed")
    )
    file = Window.partitionBy("_file").orderBy("_block")
    whole = file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "_file", "_block", "_first",
        (F.sum("_count").over(file) - F.col("_count")).alias("_before"),
        F.sum("_count").over(whole).alias("_pieces"),
        F.last("_closed").over(whole).alias("_closed"),
    )
    if len(pieces.inputFiles()) <= BROADCAST_FILES:
        blocks = F.broadcast(blocks)
    placed = pieces.join(blocks, ["_file", "_block"]).withColumn("_at", F.col("_before") + F.col("_id") - F.col("_first"))
    body = F.regexp_replace("value", f"^{BOM}", "")
    opened = F.when(F.col("_at") == 0, body).otherwise(F.concat(F.lit("["), body))
    array = F.when(F.col("_at") == F.col("_pieces") - 1, opened).otherwise(F.concat(opened, F.lit("}]")))
    record = T.ArrayType(T.StructType([T.StructField(f, T.StringType(), True) for f in fields]))
    wrapped = F.concat(F.lit('{"rows":'), numbers_as_strings(array), F.lit(',"end":"end"}'))
    shape = T.StructType([T.StructField("rows", record), T.StructField("end", T.StringType())])
    # A column of its own, so that the text is parsed once for all its uses.
    placed, found = placed.withColumn("_found", F.from_json(wrapped, shape)), F.col("_found")
    fault = F.raise_error(F.concat(F.lit("not a JSON array of records: "), F.col("_file"))).cast(record)
    complete = F.col("_closed") & found["end"].isNotNull() & ((F.size(found["rows"]) == 1) | (F.col("_pieces") == 1))
    rows = F.when(complete & found["rows"].isNotNull(), found["rows"]).otherwise(fault)
    parsed = placed.select(_series_key(key, "_file").alias(key), "_at", F.posexplode(rows).alias("_pos", "_rec"))
    return parsed.select(
        key, (F.col("_at") + F.col("_pos")).alias(position), *[F.col(f"_rec.{f}").alias(f) for f in fields]
    )


def read_csv_exports(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """CSV files read by header into ``key`` plus the declared ``schema``.

    Files may order their columns differently: those with one header are read
    together. A byte-order mark and padding around header names are dropped before
    the names are matched to the schema. Empty fields read as NULL, and values are
    cast to the declared types. A file with text but without a header that has every
    declared column fails the job with its name.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    names = F.transform(F.split(F.regexp_replace("value", BOM, ""), ","), lambda x: F.trim(F.replace(x, F.lit('"'))))
    wanted = F.array(*[F.lit(f.name) for f in schema.fields])
    header = F.when(F.size(F.array_except(wanted, names)) == 0, names)
    files = lines.where(F.trim("value") != "").groupBy("file").agg(F.min(header).alias("names"))
    groups = files.groupBy("names").agg(F.collect_set("file").alias("files")).collect()
    odd = [unquote(f) for group in groups if group["names"] is None for f in group["files"]]
    groups = [group for group in groups if group["names"] is not None]
    if groups and odd:
        raise ValueError(f"files without all of the columns {[f.name for f in schema.fields]}: {sorted(odd)}")
    parts = []
    for group in groups:
        raw = spark.read.option("header", True).csv([unquote(f) for f in group["files"]])
        parts.append(
            raw.toDF(*group["names"]).select(
                _series_key(key).alias(key),
                *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
            )
        )
    if not parts:
        raise ValueError(f"no file under {path} has the columns {[f.name for f in schema.fields]}")
    return reduce(DataFrame.unionByName, parts)


def write_parquet(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a Parquet result; ``single_file`` gathers a small report in one file.

    Only the finished rows are gathered, so the work before stays parallel; they are
    sorted by their columns from left to right.
    """
    (df.repartition(1).sortWithinPartitions(*df.columns) if single_file else df).write.mode("overwrite").parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite CSV files with a header; quotes double, white space kept."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Marks a quoted empty field on read, so that it is not taken for NULL.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with its schema.

    An unquoted empty field is NULL and a quoted one (``""``) is empty text.
    ``multiLine`` lets quoted values hold line breaks; each file is then read
    by one task, and parallelism comes from the number of files.
    """
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", True)
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite UTF-8 JSON Lines files, NULL fields written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines back with a declared schema."""
    return spark.read.schema(schema).json(path)
