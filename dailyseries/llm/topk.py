"""Exact nearest vectors by integer inner product.

Vectors are packed into shards and queries into blocks. Every block is sent to every
shard and compared with it chunk by chunk: after the first chunk only scores that
reach a query's k-th best so far are looked at. The short lists of the shards are
merged in a tree until one per query is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.common import read, shuffle_tasks, written

SHARD = 1 << 21  # numbers in a shard of vectors, on average
BLOCK = 1 << 18  # numbers in a block of queries, on average
ROWS, COLUMNS = 512, 4096  # queries and vectors in one matrix product
FAN_IN = 16  # lists merged into one at each level of the tree
LIMIT = 2**63 - 1


def usable(vector: str):
    """Whether a vector is there and holds finite numbers only."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & fine


def narrow(rows: np.ndarray) -> np.ndarray:
    """Whole numbers as 32-bit floats if those hold them all exactly."""
    return rows.astype(np.float32) if not rows.size or np.abs(rows).max() <= 2**24 else rows


def longest(rows: np.ndarray) -> float:
    """The greatest length of the rows."""
    return float(np.sqrt(np.square(rows, dtype=float).sum(axis=1).max(initial=0)))


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; beyond 64 bits the nearest limit.

    No sum of some of the products exceeds the product of both lengths, so floats that
    hold all whole numbers up to there give exact results.
    """
    bound = longest(queries) * longest(vectors) * 1.001
    if bound < 2**24:
        return queries.astype(np.float32, copy=False) @ vectors.astype(np.float32, copy=False).T
    if bound < 2**53:
        return queries.astype(float, copy=False) @ vectors.astype(float, copy=False).T
    whole = [[[int(x) for x in row] for row in m] for m in (queries, vectors)]
    exact = [[sum(a * b for a, b in zip(q, v)) for v in whole[1]] for q in whole[0]]
    return np.array([[max(-LIMIT, min(LIMIT, x)) for x in row] for row in exact], np.int64)


def best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query row, id, score) of each query's k best: higher score first, then smaller id."""
    row, found, score = (np.zeros(0, np.int64) for _ in range(3))
    edge = np.full(len(queries), -LIMIT)  # each query's k-th best score so far
    for lo in range(0, len(vectors), COLUMNS):
        new, name = scores(queries, vectors[lo : lo + COLUMNS]), ids[lo : lo + COLUMNS]
        least = edge.astype(new.dtype)
        if not lo and k < new.shape[1]:
            # One more than k, as the query itself may be among them.
            least = np.partition(new, new.shape[1] - k - 1, axis=1)[:, new.shape[1] - k - 1]
        i, j = np.divmod(np.flatnonzero(new >= least[:, None]), new.shape[1])
        other = name[j] != own[i]
        i, j = i[other], j[other]
        if not len(i):
            continue
        row, found = np.concatenate([row, i]), np.concatenate([found, name[j]])
        score = np.concatenate([score, new[i, j].astype(np.int64)])
        order = np.lexsort((found, -score, row))
        place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        order, place = order[place < k], place[place < k]
        row, found, score = row[order], found[order], score[order]
        edge[row[place == k - 1]] = score[place == k - 1]
    return row, found, score


def packed(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows of (no, width, ids, values) with about ``size`` numbers each, and the count of ``no``, from 0."""
    parts = (vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0) // size + 1
    number = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int").alias("no")
    rows = vectors.groupBy(number, F.size("vector").alias("width")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("r"))
    rows = rows.select("no", "width", F.col("r.vec_id").alias("ids"), F.flatten("r.vector").alias("values"))
    return written(rows, name), parts


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best vectors for each query.

    Both tables have vec_id and ``vector``, an array of whole numbers as doubles.
    Only vectors of a query's own length are compared with it. Rows with the query's
    own vec_id are no candidates. Rows with null vec_id take no part. A query without
    candidates gives no row. Repeated queries and vectors count once; of several vectors
    with one vec_id the least counts, compared component by component.
    """
    vectors, queries = (
        t.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")) for t in (vectors, queries)
    )
    (shards, count), (blocks, n) = packed(vectors, SHARD, "shards"), packed(queries, BLOCK, "blocks")
    # Few shards are copied, so that several tasks share the blocks of each.
    copies = min(n, -(-shuffle_tasks(vectors.sparkSession) // count))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shards = shards.withColumnRenamed("no", "shard_no").select("*", each(copies).alias("copy"), F.lit(False).alias("asks"))
    blocks = blocks.withColumn("copy", F.col("no") % copies).drop("no")
    blocks = blocks.select("*", each(count).alias("shard_no"), F.lit(True).alias("asks"))
    task = (F.col("shard_no") * copies + F.col("copy")).cast("int")
    work = shards.unionByName(blocks).repartitionById(count * copies, task)
    # A shard comes before the blocks it is compared with.
    work = work.sortWithinPartitions("shard_no", "copy", "width", "asks")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = None
        for batch in batches:
            for row in batch.itertuples():
                rows = narrow(np.asarray(row.values, float).reshape(len(row.ids), row.width))
                if not row.asks:
                    at, ids, vectors = (row.shard_no, row.width), np.asarray(row.ids), rows
                elif at == (row.shard_no, row.width):
                    for lo in range(0, len(rows), ROWS):
                        own = np.asarray(row.ids[lo : lo + ROWS])
                        i, found, score = best(rows[lo : lo + ROWS], own, vectors, ids, k)
                        yield pd.DataFrame({"query_id": own[i], "shard_no": row.shard_no, "vec_id": found, "score": score})

    lists = work.mapInPandas(run, "query_id long, shard_no int, vec_id long, score long")
    while count > 1:
        count = -(-count // FAN_IN)
        lists = lists.withColumn("shard_no", F.floor(F.col("shard_no") / FAN_IN).cast("int"))
        top = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
        lists = lists.groupBy("query_id", "shard_no").agg(top.alias("top"))
        lists = lists.select("query_id", "shard_no", F.inline("top")).withColumn("score", -F.col("s")).drop("s")
    top = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id")))
    ranked = lists.groupBy("query_id").agg(top.alias("top")).select("query_id", F.posexplode("top").alias("rank", "hit"))
    return ranked.select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.s")).alias("score")
    )


def nearest_vectors_job(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best matches of each query among all vectors, on 1/256 steps.

    Queries are the vectors whose vec_id is divisible by ``every``.
    """
    rows = read(spark, data_dir, "embeddings").where(usable("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = written(rows.select("vec_id", steps.alias("vector")), "whole-vectors")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)
