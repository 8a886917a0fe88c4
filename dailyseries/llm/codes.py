"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are trained by Lloyd's rounds on all vectors. Parts lie in blocks owned by
(position, entry, salt). An owner sums up the members it holds to move its entry, then
looks for members that another entry is now nearer to. Those alone are shuffled to their
new owners; the others stay in the files they are in. Arithmetic is in whole numbers, so
reruns agree in every bit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.common import discard, read, shuffle_tasks, written
from dailyseries.llm.topk import usable

BLOCK = 4096  # members of a block, at most
OWNED = 1 << 16  # members of an owner on average, should all prefer one entry
LIMIT = 1 << 27  # whole numbers are held within this, so that squared distances stay exact
MEMBERS = "position int, entry int, salt int, n long, total array<long>, ids binary, parts binary"
PLACED = MEMBERS + ", moved boolean"


class Codes(NamedTuple):
    """``rows``: the input with ``codes`` (an entry number per part) and ``error``; and the codebooks."""

    rows: DataFrame
    books: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all codebook numbers in order, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.books.ravel().tolist())).encode()).hexdigest()


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equal ones, and its squared distance."""
    best, where = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    for i, entry in enumerate(book):
        apart = parts - entry
        far = np.einsum("ij,ij->i", apart, apart)
        near = far < best
        best[near], where[near] = far[near], i
    return where, best


def blocks(position: int, entry: np.ndarray, ids: np.ndarray, parts: np.ndarray, salts: int) -> Iterator[tuple]:
    """Members of one position as rows of MEMBERS, one or more for each entry."""
    order = np.argsort(entry, kind="stable")
    for rows in np.split(order, np.nonzero(np.diff(entry[order]))[0] + 1):
        for lo in range(0, len(rows), BLOCK):
            some = rows[lo : lo + BLOCK]
            total = parts[some].sum(axis=0)
            salt = int(ids[some[0]]) % salts
            yield (
                position, int(entry[some[0]]), salt, len(some), total.tolist(),
                ids[some].tobytes(), parts[some].astype(np.int32).tobytes(),
            )


def members(row: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and parts of a block."""
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.parts, np.int32).astype(np.int64).reshape(row.n, -1)


def names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def first_owners(rows: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    """Blocks of all parts, by the entry nearest to them at the start."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["row"].to_numpy()
            whole = np.stack(batch["whole"].to_numpy()).astype(np.int64) if len(batch) else np.zeros((0, 1), np.int64)
            cut = np.split(whole, len(books), axis=1) if len(batch) else []
            found = [b for p, part in enumerate(cut) for b in blocks(p, nearest(part, books[p])[0], ids, part, salts)]
            yield pd.DataFrame(found, columns=names(MEMBERS))

    return rows.select("row", "whole").mapInPandas(run, MEMBERS)


def settle(arrivals: DataFrame, salts: int) -> DataFrame:
    """Send blocks to their owners, who merge small ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[tuple[int, int], list] = {}

        def merged(key: tuple[int, int]) -> list[tuple]:
            ids, parts = zip(*waiting.pop(key))
            ids, parts = np.concatenate(ids), np.concatenate(parts)
            return list(blocks(key[0], np.full(len(ids), key[1]), ids, parts, salts))

        for batch in batches:
            for row in batch.itertuples(index=False):
                key = row.position, row.entry
                waiting.setdefault(key, []).append(members(row))
                if sum(len(ids) for ids, _ in waiting[key]) >= BLOCK:
                    yield pd.DataFrame(merged(key), columns=names(MEMBERS))
        rest = [row for key in list(waiting) for row in merged(key)]
        yield pd.DataFrame(rest, columns=names(MEMBERS))

    dealt = arrivals.repartition(shuffle_tasks(arrivals.sparkSession), "position", "entry", "salt")
    return dealt.mapInPandas(run, MEMBERS)


def updated(owned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the rounded-down mean of its owners' members; unused ones stay.

    One row per codebook number comes back, whatever the size of the table.
    """
    sums = owned.select("position", "entry", "n", F.posexplode("total").alias("place", "total"))
    sums = sums.groupBy("position", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    books = books.copy()
    for row in sums.collect():
        books[row.position, row.entry, row.place] = row.total // row.n
    return books


def reassigned(owned: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    """Blocks by the entry that is nearest now; ``moved`` marks those with a new one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, parts = members(row)
                entry, _ = nearest(parts, books[row.position])
                found = blocks(row.position, entry, ids, parts, salts)
                yield pd.DataFrame([(*b, b[1] != row.entry) for b in found], columns=names(PLACED))

    return owned.mapInPandas(run, PLACED)


def coded(owned: DataFrame, books: np.ndarray) -> DataFrame:
    """(row, position, code, error) of every part by the final codebooks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, parts = members(row)
                code, error = nearest(parts, books[row.position])
                yield pd.DataFrame({"row": ids, "position": row.position, "code": code, "error": error})

    return owned.mapInPandas(run, "row long, position int, code int, error long")


def compress(
    rows: DataFrame, vector: str = "vector", order: str = "vec_id", scale: int = 4096,
    parts: int = 8, entries: int = 16, rounds: int = 6,
) -> Codes:
    """Codes of all usable vectors, with codebooks trained on them.

    Components become floor(scale * x), held within 2**27. Each codebook starts with the
    parts of the vectors that come first by ``order``; with fewer vectors than ``entries``
    it is shorter. Rows whose vector is null, holds null or non-finite components, or has
    another length than the first one are left out; so are all if ``parts`` does not
    divide that length. Rows may repeat. Columns ``codes`` and ``error`` are replaced.
    """
    number: Column = F.transform(vector, lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("int"))
    kept = rows.drop("codes", "error").where(usable(vector))
    kept = written(kept.select(F.struct("*").alias("own"), number.alias("whole"), F.monotonically_increasing_id().alias("row")), "whole-vectors")
    seeds = kept.orderBy(F.col(f"own.{order}").asc_nulls_last(), "whole").select("whole").limit(entries).collect()
    width = len(seeds[0].whole) if seeds else 0
    seeds = [r.whole for r in seeds if len(r.whole) == width and width and width % parts == 0]
    books = np.array(seeds, np.int64).reshape(len(seeds), parts, width // parts).transpose(1, 0, 2)
    fitting = kept.where(F.size("whole") == width) if seeds else kept.where("false")
    salts = 1 + fitting.count() // OWNED
    tables = [written(settle(first_owners(fitting, books, salts), salts), "members")]
    owned = tables[0]
    for step in range(rounds):
        books = updated(owned, books)
        if step < rounds - 1:
            placed = written(reassigned(owned, books, salts), "placed-members")
            arrived = written(settle(placed.where("moved").drop("moved"), salts), "arrived-members")
            discard(*tables)
            tables = [placed, arrived]
            owned = placed.where("not moved").drop("moved").unionByName(arrived)
    cells = coded(owned, books).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("position", "code"))).alias("cells"), F.sum("error").alias("error")
    )
    found = cells.select("row", F.col("cells.code").alias("codes"), "error").join(kept.select("row", "own"), "row")
    return Codes(found.select("own.*", "codes", "error"), books)


def with_group_error(rows: DataFrame, group: str) -> DataFrame:
    """Add ``group_error``: the error of all rows with the same ``group``, nulls together."""
    totals = rows.groupBy(F.col(group).alias("of_group")).agg(F.try_sum("error").alias("group_error"))
    return rows.join(totals, F.col(group).eqNullSafe(F.col("of_group"))).drop("of_group")


def compress_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all vectors, how far they are off, and a digest of the codebooks."""
    found = compress(read(spark, data_dir, "embeddings"), "embedding")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return with_group_error(found.rows, "label").select(
        "vec_id", code.alias("code"), "error", F.col("group_error").alias("label_error"),
        F.lit(found.digest()).alias("codebooks_sha256"),
    )
