"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors of a label again and again along random projections;
those close to a cut go to both sides. A node whose vectors lie so close together
that no cut saves comparisons stays whole, however large it is. Vectors are compared
within leaves only, large leaves as pairs of tiles. Every found pair is verified in
double precision, and many trees make it unlikely that a close pair never shares a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.common import read, shuffle_tasks, written
from dailyseries.llm.components import connected_components
from dailyseries.llm.simhash import Forest
from dailyseries.llm.topk import usable

LEAF = 512  # vectors that are compared without further splits
TILE = 2048  # vectors of a large leaf that meet another tile at once, on average
TREES = 6
SPILL = 0.5  # how near a cut counts as both sides, in typical projected distances of a link
PAYS = 0.8  # part of a node's comparisons that a cut may leave at most
WAYS = 16  # random directions of a tree
SAMPLE = 512  # vectors of a node that decide its cut, on average
ROWS = 256


def directions(tree: int, width: int) -> np.ndarray:
    """The tree's random unit directions."""
    found = np.random.default_rng([tree, width]).normal(size=(width, WAYS))
    return found / np.maximum(np.linalg.norm(found, axis=0), 1e-300)


def unit(rows: list) -> np.ndarray:
    x = np.array([np.asarray(r, float) for r in rows])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def best_cut(along: np.ndarray, margin: float) -> tuple[int, float] | None:
    """The direction and place of the cut that leaves the fewest comparisons.

    Rows within ``margin`` of a cut count on both sides. None if no cut pays.
    """
    cuts = np.quantile(along, np.arange(1, 10) / 10, axis=0)
    left = (along <= cuts[:, None] + margin).mean(axis=1)
    right = (along > cuts[:, None] - margin).mean(axis=1)
    work = left**2 + right**2
    place, way = np.unravel_index(work.argmin(), work.shape)
    return (int(way), float(cuts[place, way])) if work[place, way] <= PAYS else None


def leaves(vectors: DataFrame, cosine: float, trees: int) -> DataFrame:
    """(item, group, tree, leaf, n) of every vector, several leaves a tree where it spills.

    A level splits all nodes that are still too large at once, each by a sample of its
    rows. ``n`` is the number of vectors in the leaf.
    """

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                x = unit(part["vector"].tolist())
                margin = SPILL * np.sqrt(max(0.0, 2 - 2 * cosine) / width)
                for tree in range(trees):
                    along = (x @ directions(tree, width)).astype(np.float32)
                    yield pd.DataFrame(
                        {"item": part["item"], "group": part["group"], "tree": tree, "margin": margin, "along": list(along)}
                    )

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        found = best_cut(np.array(part["along"].tolist()), part["margin"].iloc[0])
        out = part[["group", "tree", "leaf"]].iloc[:1]
        return out.assign(way=found[0], cut=found[1]) if found else out.iloc[:0].assign(way=0, cut=0.0)

    schema = "item long, group long, tree int, margin double, along array<float>"
    columns = vectors.select("item", "group", F.size("vector").alias("width"), "vector")
    rows = columns.mapInPandas(project, schema).withColumn("leaf", F.lit(1).cast("long"))
    rows, done, node, level = written(rows, "projections"), None, ["group", "tree", "leaf"], 0
    while True:
        rows = rows.join(rows.groupBy(*node).agg(F.count("*").alias("n")), node)
        sample = rows.where((F.col("n") > LEAF) & (F.pmod(F.xxhash64("item", F.lit(level)), "n") < SAMPLE))
        cuts = sample.select(*node, "margin", "along").groupBy(*node).applyInPandas(
            choose, "group long, tree int, leaf long, way int, cut double"
        )
        rows = rows.join(written(cuts, "cuts"), node, "left")
        final = rows.where("cut is null").select("item", *node, "n")
        done = final if done is None else done.union(final)
        at = F.get("along", "way")
        side = F.filter(
            F.array(
                F.when(at <= F.col("cut") + F.col("margin"), F.xxhash64("leaf", F.lit(0))),
                F.when(at > F.col("cut") - F.col("margin"), F.xxhash64("leaf", F.lit(1))),
            ),
            lambda x: x.isNotNull(),
        )
        rows = rows.where("cut is not null").select("item", "group", "tree", "margin", "along", F.explode(side).alias("leaf"))
        rows = written(rows, "projections")
        if rows.isEmpty():
            return written(done, "leaves")
        level += 1


def links(vectors: DataFrame, cosine: float, trees: int) -> DataFrame:
    """(item, other, near): how many copies of other items each item links to, and a
    member of its group of linked items.

    Every pair of tiles reports counts, not pairs. A pair that shares several leaves is
    counted in the first of them only.
    """
    where = leaves(vectors, cosine, trees).withColumn("home", F.xxhash64("group", "tree", "leaf"))
    homes = where.groupBy("item").agg(F.sort_array(F.collect_list("home")).alias("homes"))
    tiles = F.ceil(F.col("n") / TILE)
    members = where.select("item", "home", tiles.alias("tiles"), F.pmod(F.xxhash64("item"), tiles).alias("tile"))
    members = members.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("mate"))
    members = members.select("item", "home", "tile", F.least("tile", "mate").alias("one"), F.greatest("tile", "mate").alias("two"))
    members = members.join(homes, "item").join(vectors.select("item", "copies", "vector"), "item")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        x = unit(part["vector"].tolist())
        item, copies, home = part["item"].to_numpy(), part["copies"].to_numpy(), part["home"].iloc[0]
        # Which leaves before this one, in the order of their names, hold each item.
        names, column = np.unique(np.concatenate(part["homes"].tolist()), return_inverse=True)
        earlier = np.zeros((len(part), len(names)), np.float32)
        earlier[np.repeat(np.arange(len(part)), part["homes"].map(len)), column] = 1
        earlier = earlier[:, names < home]
        counts, groups = np.zeros(len(part), np.int64), Forest(len(part))
        one, two = (np.nonzero(part["tile"] == part[side].iloc[0])[0] for side in ("one", "two"))
        within = part["one"].iloc[0] == part["two"].iloc[0]
        for lo in range(0, len(one), ROWS):
            rows = one[lo : lo + ROWS]
            near = (x[rows] @ x[two].T >= cosine) & (rows[:, None] != two)
            # First neighbours join most of a dense group; the rest is links between groups.
            groups.link(rows, np.where(near.any(axis=1), two[near.argmax(axis=1)], rows))
            groups.link(two, np.where(near.any(axis=0), rows[near.argmax(axis=0)], two))
            i, j = np.nonzero(near & (groups.roots(rows)[:, None] != groups.roots(two)))
            groups.link(rows[i], two[j])
            near &= earlier[rows] @ earlier[two].T == 0
            counts[rows] += near @ copies[two]
            if not within:
                counts[two] += copies[rows] @ near
        root = groups.roots(np.arange(len(part)))
        use = (counts > 0) | (root != np.arange(len(part)))
        return pd.DataFrame({"item": item[use], "other": counts[use], "near": item[root[use]]})

    tasks, pair = shuffle_tasks(vectors.sparkSession), ["home", "one", "two"]
    grouped = members.repartition(tasks, *pair).groupBy(*pair)
    return written(grouped.applyInPandas(compare, "item long, other long, near long"), "vector-links")


def near_vectors(rows: DataFrame, cosine: float = 0.98, trees: int = TREES) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, vector, label).

    Vectors link when their labels are equal and their cosine is ``cosine`` or more.
    Null, zero or non-finite vectors and null labels link with nothing. Equal vectors
    are compared once and then counted as often as they occur.
    """
    able = usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    marked = rows.select("vec_id", F.when(able, F.xxhash64("label", "vector")).alias("item"), "label", "vector")
    marked = written(marked, "vector-items")
    ids = marked.select("vec_id", "item")
    items = marked.where("item is not null").groupBy("item").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"),
        F.first("vector").alias("vector"), F.xxhash64(F.first("label"), F.size(F.first("vector"))).alias("group"),
    )
    items = written(items, "distinct-vectors")
    found = links(items, cosine, trees)
    groups = connected_components(found.select(F.col("item").alias("a"), F.col("near").alias("b")))
    near = items.select("item", "copies", "first").join(found.groupBy("item").agg(F.sum("other").alias("other")), "item", "left")
    near = near.join(groups, F.col("item") == F.col("node"), "left").select(
        "item", "first", (F.col("copies") - 1 + F.coalesce("other", F.lit(0))).alias("links"),
        F.coalesce("component", "item").alias("group"),
    )
    near = written(near, "vector-groups")
    near = near.join(near.groupBy("group").agg(F.min("first").alias("root")), "group").select("item", "links", "root")
    out = ids.join(near, "item", "left")
    component = F.when(F.col("item").isNull(), F.col("vec_id")).otherwise(F.col("root"))
    return out.select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors."""
    rows = read(spark, data_dir, "embeddings")
    return near_vectors(rows.select("vec_id", F.col("embedding").alias("vector"), "label"))
