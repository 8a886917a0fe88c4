"""Exact copies of texts: which row of each group of equal texts stays.

A few texts can make up much of a corpus. A Misra-Gries sketch names the digests that
may be that frequent, one pass over those alone verifies their counts and winners, and
the few winners are broadcast, so their rows are judged where they lie. All other digests
are grouped by an ordinary shuffle. Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.common import read, written

TRACKED = 1000  # digests the sketch follows; more frequent ones than about 1 in 300 are all found
FANS = 256  # sketches merged side by side before the last merge


def frequent(digests: DataFrame) -> DataFrame:
    """(mark) of at most ``TRACKED`` digests, among them all that are very frequent.

    ``digests`` has ``mark``, a number made of the digest. Sketches of the tasks are merged
    in two steps, so that no task receives those of a whole cluster.
    """
    parts = digests.groupBy(F.pmod(F.spark_partition_id(), F.lit(FANS)).alias("fan")).agg(
        F.expr(f"approx_top_k_accumulate(mark, {TRACKED})").alias("sketch")
    )
    # Grouped by a constant, as merging no sketches at all fails.
    top = parts.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED}), {TRACKED})").alias("top")
    )
    return top.select(F.explode("top.item").alias("mark"))


def copy_groups(rows: DataFrame, text: str = "text", normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``rows``.

    Texts are equal if they are the same after ``normalise`` (default: no change); null
    counts as empty. The row with the largest doc_id stays. A null doc_id ranks below all
    others, and of rows with one text and one doc_id exactly one stays.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    body = normalise(body) if normalise else body
    slim = rows.select("doc_id", F.unhex(F.sha2(body, 256)).alias("digest"))
    slim = written(slim.withColumn("row", F.monotonically_increasing_id()), "text-digests")
    slim = slim.withColumn("mark", F.xxhash64("digest"))
    winner = [F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("group_size")]
    often = F.broadcast(frequent(slim.select("mark")))
    heavy = written(slim.join(often, "mark", "left_semi").groupBy("digest").agg(*winner), "frequent-texts")
    judged = slim.join(F.broadcast(heavy), "digest", "left")
    rest = judged.where("winner is null").select("doc_id", "digest", "row")
    rest = rest.join(rest.groupBy("digest").agg(*winner), "digest")
    columns = ["doc_id", "digest", "row", "winner", "group_size"]
    return judged.where("winner is not null").select(*columns).union(rest.select(*columns)).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(rows: DataFrame, text: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all columns; doc_id must be unique."""
    stay = copy_groups(rows, text).where("kept").select("doc_id")
    return rows.join(stay, "doc_id", "left_semi")


def copy_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and of which one."""
    return copy_groups(read(spark, data_dir, "documents"))
