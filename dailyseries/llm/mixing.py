"""Mix sources to target weights with an evenly spread, repeatable schedule.

The schedule is a row of slots of equally many words. Slot i sits at the
fractional part of i times the golden ratio; the source whose stretch of the
cumulative target weights holds that point fills the slot. Each source's
documents are shuffled into one stream of words, cut into blocks of the slot
size, and its r-th slot takes the documents of its r-th block. Any long stretch of
the schedule is therefore close to the target mix. Only DataFrame operations are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.llm.common import hash_position, read, running_start, written

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
CELLS = 4096
STEP = 1 << 20
STEP_GOLDEN = 0.607787409740351  # fractional part of STEP times the golden ratio
STREAM_WORDS = 500_000  # words of one source that one task orders
RANK_SLOTS = 1 << 17


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """Words to take from each source: its weight's part of ``share`` times all words.

    Sources in code-point order, null last, take ``weights`` in turn. A source
    gives at most ``repeats`` times its own words; what it cannot give goes to the
    others by weight. The windows hold one row per source.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    s = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    s = s.withColumn("source_no", F.row_number().over(ranked) - 1)
    turn = F.col("source_no") % len(weights) + 1
    s = s.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    s = s.withColumn("cap", F.col("source_size") * float(repeats))
    # Those that are full first. Each finds the level at which the rest would stand.
    first = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = first.rowsBetween(Window.unboundedPreceding, -1)
    onward = first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    s = s.withColumn("level", left / F.sum("weight").over(onward))
    s = s.withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    rest = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(rest * F.col("weight"))
    return s.select("source", "source_no", "source_size", target.alias("target"))


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """(source_no, rank, slot) of every slot: rank counts the source's slots from 0.

    A source's number of slots differs from its share by a few at most, in any stretch.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    ordered = Window.orderBy("source_no")
    upto = F.sum("target").over(ordered) / F.lit(total or 1.0)
    spans = targets.withColumn("hi", upto).withColumn("lo", F.coalesce(F.lag("hi").over(ordered), F.lit(0.0)))
    cells = F.sequence(F.floor(F.col("lo") * CELLS), F.least(F.floor(F.col("hi") * CELLS), F.lit(CELLS - 1)))
    spans = spans.where("hi > lo").select("source_no", "lo", "hi", F.explode(cells).alias("cell"))
    slot = F.col("slot")
    point = F.floor(slot / STEP) * STEP_GOLDEN
    point = (point - F.floor(point)) + (slot % STEP) * GOLDEN
    slots = spark.range(int(-(-total // block))).select(F.col("id").alias("slot"))
    slots = slots.withColumn("point", point - F.floor(point))
    slots = slots.withColumn("cell", F.floor(F.col("point") * CELLS)).join(spans, "cell")
    slots = slots.where("point >= lo and point < hi").withColumn("part", F.floor(slot / RANK_SLOTS))
    ranked = running_start(slots.select("slot", "source_no", "part"), ["source_no"], "part", [slot], F.lit(1), "rank")
    return ranked.select("source_no", "rank", "slot")


class Mix(NamedTuple):
    """``copies``: (row, slot, place) of every copy taken, in the order of slot and place.

    ``sources``: source, source_no, source_size and target, in words.
    """

    copies: DataFrame
    sources: DataFrame


def mix(
    rows: DataFrame, block: int = 256, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2
) -> Mix:
    """Fill the schedule with documents of ``rows``: row (unique), doc_id, source and size.

    A copy belongs to the block that holds its middle, and is taken whole if its source has
    a slot for that block. Sources therefore miss their targets by a few blocks and half a
    document at most. A row is taken ``repeats`` times at most; one without words is not
    taken. The order depends on doc_id and size only, so reruns agree. Rows may repeat.
    """
    sources = written(source_targets(rows, weights, share, repeats), "mix-targets")
    known = sources.select(F.col("source").alias("of"), "source_no", "source_size")
    placed = rows.join(known, F.col("source").eqNullSafe(F.col("of"))).withColumn("at", hash_position("doc_id", "size"))
    parts = F.ceil((F.col("source_size") + 1) / STREAM_WORDS)
    placed = placed.withColumn("part", F.floor(F.col("at") * parts)).drop("source", "of")
    order = [F.col("at"), F.col("doc_id"), F.col("row")]
    stream = running_start(placed, ["source_no"], "part", order, F.col("size"), "start")
    # A document comes round again one source length later.
    turn = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("turn")
    copies = stream.where("size > 0").select("*", turn)
    middle = F.col("start") + F.col("turn") * F.col("source_size") + F.col("size") / 2
    copies = copies.select("row", "source_no", middle.alias("place"), F.floor(middle / block).alias("rank"))
    taken = copies.join(schedule(sources, block), ["source_no", "rank"])
    return Mix(written(taken.select("row", "slot", "place"), "mix-copies"), sources)


def numbered(docs: DataFrame, size: Column) -> DataFrame:
    """The columns of ``docs`` in ``own``, beside row, doc_id, source and size."""
    rows = docs.select(F.struct("*").alias("own"), F.monotonically_increasing_id().alias("row"), size.alias("size"))
    return written(rows.select("own", "row", "own.doc_id", "own.source", "size"), "mix-rows")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a whole document per copy taken, in slot order, with the columns of ``docs``.

    Options are those of :func:`mix`.
    """
    rows = numbered(docs, word_count(F.col("text")))
    copies = mix(rows.drop("own"), **options).copies
    mixed = rows.select("own", "row").join(copies, "row").repartitionByRange("slot", "place")
    return mixed.sortWithinPartitions("slot", "place").select("own.*")


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, repeats counted."""
    docs = read(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    rows = numbered(sized, F.col("words")).drop("own")
    found = mix(rows)
    times = found.copies.groupBy("row").agg(F.count("*").alias("times"))
    sources = found.sources.withColumnRenamed("source", "of")
    rows = rows.join(times, "row", "left").join(sources, F.col("source").eqNullSafe(F.col("of")))
    taken = F.coalesce("times", F.lit(0)) * F.col("size")
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")
