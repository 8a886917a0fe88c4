"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared exactly: they are laid out in tiles by their number of
set bits, tile pairs whose counts differ by more than the radius are skipped, and
all others are compared with exclusive-or and bit counts on arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.common import read, shuffle_tasks, written
from dailyseries.llm.components import connected_components

SEED = 42
TILE = 16_384  # fingerprints a tile holds on average, at most
ROWS = 256  # of one tile, compared with all of another at once


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included.

    Words lie between ASCII white space, A-Z in lower case. A text of fewer words
    than a shingle counts as one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(words[i : i + shingle]), SEED) for i in range(n)), np.uint64, n)
    set_bits = np.zeros(64, np.int64)
    for lo in range(0, n, 1 << 16):
        part = hashes[lo : lo + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is a signed 64-bit integer."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": marks.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fingerprint long")


class Forest:
    """Groups of array positions that were found to be linked."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def roots(self, at: np.ndarray) -> np.ndarray:
        up = self.parent[at]
        while (above := self.parent[up]).tolist() != up.tolist():
            up = above
        return up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Unite the groups of a[i] and b[i]; work shrinks as groups merge."""
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            lo, hi = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            self.parent[hi] = lo
            a, b = hi, lo


def linked(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that join all fingerprints of two tiles within the radius.

    Those reachable through each other hang on one of them, so a group of any
    size gives fewer links than it has members.
    """
    both = np.concatenate([left, right])
    groups = Forest(len(both))
    for lo in range(0, len(left), ROWS):
        near = np.bitwise_count(left[lo : lo + ROWS, None] ^ right[None, :]) <= radius
        i, j = np.nonzero(near)
        groups.link(i + lo, j + len(left))
    root = groups.roots(np.arange(len(both)))
    keep = both != both[root]
    return both[keep], both[root][keep]


def near_fingerprints(marks: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in ``radius`` bits or fewer.

    Every tile meets each tile whose bit counts lie within the radius. The links
    returned connect the same fingerprints as all such pairs would.
    """
    distinct = marks.select("fingerprint").distinct()
    distinct = written(distinct.withColumn("bits", F.bit_count("fingerprint")), "fingerprints")
    counts = distinct.groupBy("bits").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    # 65 bit counts at most, so both tables of tile numbers stay small.
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int").alias("part")
    tiles = distinct.join(F.broadcast(counts), "bits").select("bits", tile, "fingerprint")
    tiles = tiles.groupBy("bits", "part").agg(F.collect_list("fingerprint").alias("marks"))
    tiles = written(tiles, "fingerprint-tiles")
    names = tiles.select("bits", "part")
    near = F.explode(F.sequence(F.col("bits"), F.col("bits") + radius)).alias("other_bits")
    others = names.select(F.col("bits").alias("other_bits"), F.col("part").alias("other_part"))
    pairs = names.select("bits", "part", near).join(others, "other_bits")
    pairs = pairs.where("other_bits > bits or other_part >= part")
    right = tiles.select(
        F.col("bits").alias("other_bits"), F.col("part").alias("other_part"), F.col("marks").alias("other_marks")
    )
    work = pairs.join(tiles, ["bits", "part"]).join(right, ["other_bits", "other_part"])
    spread = work.select("marks", "other_marks", F.xxhash64("bits", "part", "other_bits", "other_part").alias("key"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in zip(batch["marks"], batch["other_marks"]):
                found = linked(np.asarray(a, np.int64).view(np.uint64), np.asarray(b, np.int64).view(np.uint64), radius)
                yield pd.DataFrame({"a": found[0].view(np.int64), "b": found[1].view(np.int64)})

    tasks = shuffle_tasks(marks.sparkSession)
    return spread.repartition(tasks, "key").select("marks", "other_marks").mapInPandas(run, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable through fingerprints that
    differ in ``radius`` bits or fewer. Texts without words share fingerprint zero
    and are linked like others. A null doc_id takes part but is never the smallest
    unless its group has no other. Repeated rows stay repeated.
    """
    marks = written(fingerprints(docs, shingle), "document-fingerprints")
    groups = connected_components(near_fingerprints(marks, radius))
    smallest = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    smallest = smallest.join(groups, F.col("fingerprint") == F.col("node"), "left")
    smallest = smallest.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    smallest = written(smallest, "fingerprint-groups")
    of_group = smallest.groupBy("group").agg(F.min("first").alias("component_id"))
    return marks.join(smallest.join(of_group, "group").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest doc_id, null last.

    Rows are told apart by a number of their own, so doc_id may be null or repeated.
    """
    rows = docs.select(F.struct("*").alias("own"), F.monotonically_increasing_id().alias("row"))
    rows = written(rows, "numbered-documents")
    groups = simhash_groups(rows.select(F.col("row").alias("doc_id"), "own.text"), shingle, radius)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id")
    groups = written(groups.join(rows.select("row", "own.doc_id"), "row"), "document-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.row")
    # Fewer rows go than stay: the texts need no shuffle unless very many go.
    gone = written(groups.join(kept, "row", "left_anti").select("row"), "near-duplicates")
    return rows.join(gone, "row", "left_anti").select("own.*")


def simhash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, from 4-word shingles within 4 bits."""
    groups = simhash_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
