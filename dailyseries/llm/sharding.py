"""Shards of near-equal bytes that keep rows with similar metadata together.

A k-d tree over the metadata: every node is cut at the weighted median of the
dimension along which its rows spread widest, until each leaf holds the target
bytes. A reader that wants one source, language or length range then opens few
shards. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.common import discard, read, running_start, written

CELL = 20  # bits of a coordinate; as many more break ties
BINS = 4096
SLOT_ROWS = 100_000  # rows numbered by one task


def category(column: str) -> Column:
    """Coordinate of a text column: equal values share a point, null is 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string")), F.lit(0)) / F.lit(float(1 << 32))


def magnitude(column: str) -> Column:
    """Coordinate of a byte or row count: its logarithm; null is 0."""
    return F.coalesce(F.log2(F.greatest(F.col(column), F.lit(1))), F.lit(0.0)) / 63


def kd_shards(rows: DataFrame, size: str, dimensions: list[Column], tie: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within it).

    ``dimensions`` are coordinates in [0, 1]; ``size`` is a positive weight. Rows
    with equal coordinates are ordered by a hash of ``tie``, so a value that holds
    a large part of all rows is cut like any other. Rows equal in ``tie`` too stay
    together. Columns ``shard`` and ``slot`` are replaced, names that begin with ``_``
    are reserved. An empty table stays empty.

    The driver receives one row per open node, at most ``shards``. The cuts found so
    far are constants of the next pass, so every pass is one scan of the coordinates.
    """
    spare = F.shiftrightunsigned(F.xxhash64(*tie), 64 - CELL)
    cells = [F.floor(F.least(F.greatest(d, F.lit(0.0)), F.lit(1.0)) * ((1 << CELL) - 1)) for d in dimensions]
    keys = F.array(*[F.shiftleft(c, CELL).bitwiseOR(spare) for c in cells])
    placed = written(rows.withColumn("_keys", keys).drop("shard", "slot"), "shard-points")
    points = placed.select("_keys", F.col(size).alias("_size"))
    leaves, tree = {1: shards}, {}
    while any(n > 1 for n in leaves.values()):
        cuts = _medians(points.withColumn("_node", leaf(tree)), leaves, len(dimensions))
        if not cuts:
            break
        tree |= cuts
        for node in cuts:
            n = leaves.pop(node)
            leaves[2 * node], leaves[2 * node + 1] = n // 2, n - n // 2
    # Leaves from left to right: compare their paths as binary fractions.
    order = sorted(leaves, key=lambda node: node / (1 << node.bit_length()))
    shard = by_node({node: i for i, node in enumerate(order)}, leaf(tree), "int")
    sharded = written(placed.withColumn("shard", shard).drop("_keys"), "shards")
    discard(placed)
    count = sharded.groupBy("shard").agg(F.ceil(F.count("*") / SLOT_ROWS).alias("_parts"))
    place = F.shiftrightunsigned(F.xxhash64(*tie), 11) / F.lit(float(1 << 53))
    placed = sharded.join(F.broadcast(count), "shard").withColumn("_place", place)
    placed = placed.withColumn("_part", F.floor(F.col("_place") * F.col("_parts")))
    numbered = running_start(placed, ["shard"], "_part", [F.col("_place")], F.lit(1), "slot")
    return numbered.drop("_part", "_parts", "_place")


def by_node(values: dict[int, float], node: Column, kind: str) -> Column:
    """The value of a row's ``node``, from a constant array; null for nodes without one."""
    listed = ", ".join(str(values.get(i, "null")) for i in range(max(values, default=0) + 1))
    return F.get(F.expr(f"cast(array({listed}) as array<{kind}>)"), node)


def leaf(tree: dict[int, tuple[int, int]]) -> Column:
    """The node that a row's ``_keys`` lead to from node 1 down; ``tree`` has (dimension, cut) by node."""

    def down(node: Column, _: Column) -> Column:
        key = F.get("_keys", by_node({k: dim for k, (dim, _) in tree.items()}, node, "int"))
        right = key >= by_node({k: cut for k, (_, cut) in tree.items()}, node, "long")
        return F.when(right.isNull(), node).otherwise(node * 2 + right.cast("long"))

    levels = max(tree, default=0).bit_length()
    root = F.lit(1).cast("long")
    return F.aggregate(F.sequence(F.lit(1), F.lit(levels)), root, down) if levels else root


def _medians(points: DataFrame, leaves: dict[int, int], dims: int) -> dict[int, tuple[int, int]]:
    """(dimension, cut) of each node that still has several leaves."""
    spans = [f(F.col("_keys")[i]).alias(f"{n}{i}") for i in range(dims) for n, f in (("lo", F.min), ("hi", F.max))]
    nodes = points.groupBy("_node").agg(F.sum("_size").alias("total"), *spans).collect()
    search = {}
    for r in nodes:
        node, n = r["_node"], leaves[r["_node"]]
        if n > 1:
            dim = max(range(dims), key=lambda i: r[f"hi{i}"] - r[f"lo{i}"])
            search[node] = (dim, r[f"lo{dim}"], r[f"hi{dim}"], r["total"] * (n // 2) / n)
    cuts = {}
    while search:
        # The part of a node's range in which its median lies shrinks by BINS a pass.
        open_ = [(k, d, lo, -(-(hi - lo + 1) // BINS), float(aim)) for k, (d, lo, hi, aim) in search.items()]
        dim, low, width, aims = ({row[0]: row[i] for row in open_} for i in range(1, 5))
        node = F.col("_node")
        bins = (
            points.withColumn("_at", F.get("_keys", by_node(dim, node, "int")) - by_node(low, node, "long"))
            .where(F.col("_at") >= 0)
            .withColumn("_width", by_node(width, node, "long"))
            .withColumn("_bin", F.expr("_at div _width"))
            .where(F.col("_bin") < BINS)
            .groupBy("_node", "_bin")
            .agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
            .groupBy("_node")
            .agg(F.array_sort(F.collect_list(F.struct("_bin", "bytes", "rows"))).alias("bins"))
            .withColumn("_aim", by_node(aims, node, "double"))
        )
        # The first bin at whose end the node's left part has what it should.
        nothing = F.named_struct(*map(F.lit, ("bin", -1, "before", 0, "bytes", 0, "rows", 0)))
        nothing = nothing.cast("struct<bin:bigint,before:bigint,bytes:bigint,rows:bigint>")
        at = F.aggregate(
            "bins",
            nothing,
            lambda a, x: F.when(a["before"] + a["bytes"] >= F.col("_aim"), a).otherwise(
                F.struct(
                    x["_bin"].alias("bin"), (a["before"] + a["bytes"]).alias("before"),
                    x["bytes"].alias("bytes"), x["rows"].alias("rows"),
                )
            ),
        )
        found = {r["_node"]: r["at"] for r in bins.select("_node", at.alias("at")).collect()}
        for node, dim, lo, width, aim in open_:
            at = found[node]
            start = lo + at["bin"] * width
            if width == 1 or at["rows"] <= 1 or at["bytes"] < 0.0005 * aim / leaves[node]:
                after = at["before"] + at["bytes"] - aim < aim - at["before"]
                cuts[node] = dim, start + width if after else start
                del search[node]
            else:
                search[node] = (dim, start, start + width - 1, aim - at["before"])
    return cuts


def shard_documents_job(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Deal all documents into shards of near-equal bytes by source, language and length.

    A document weighs its UTF-8 bytes plus 16 of framing; a null text has none.
    """
    docs = read(spark, data_dir, "documents")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        "source",
        "lang",
    )
    dims = [category("source"), category("lang"), magnitude("size")]
    placed = kd_shards(rows, "size", dims, ["doc_id", "text_crc32"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang",
    )
