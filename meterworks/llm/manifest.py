"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one hash tree per group; the groups' roots are the
leaves of a tree over all.  Whoever knows the root can check any row with
its proof alone, a digest per level.

Trees are hashed upwards in blocks of neighbouring nodes.  Proofs come from
pointer jumping: every node holds the siblings on its way to an ancestor, and
each self-join appends that ancestor's own way, which doubles the distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.sources.sinks import materialise

BLOCK_LEVELS = 10
NODES = "tree string, level int, pos long, total long, digest string, step string"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 (hex) of a row's values: ``-`` for null, else length in bytes, ``:`` and the value as text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``.

    A step is ``<`` or ``>`` for the side of the sibling, and its digest; a
    node without a sibling is hashed alone.
    """
    def up(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(F.startswith(step, F.lit("<")), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(proof, leaf, up)


def proof_digests(proof: Column) -> Column:
    """The digests of a proof in a row, from the leaf's sibling upwards."""
    return F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), "")


def number_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, the row's place in its ``tree``, and ``total``, the tree's number of leaves.

    Rows are sorted across the cluster; each part only needs to know how many
    rows of a tree lie in earlier parts.
    """
    keys = ["tree", *order, "digest"]
    parts = materialise(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()),
        "leaves",
    )
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "tree", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("total"),
    )
    return (
        parts.join(starts, ["tree", "_part"]).withColumn("pos", F.col("_row") + F.col("_shift"))
        .drop("_part", "_row", "_shift")
    )


def climb(level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Hash a block of neighbouring nodes upwards until one node is left."""

    def up(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        tree, total, first = block["tree"].iat[0], int(block["total"].iat[0]), int(block["pos"].iat[0])
        nodes, rows = block["digest"].tolist(), []
        for height in range(level, level + BLOCK_LEVELS + 1):
            alone = height == level + BLOCK_LEVELS or total == 1
            for k, digest in enumerate(nodes):
                sibling = nodes[k ^ 1] if k ^ 1 < len(nodes) else ""
                rows.append((height, first + k, total, digest, None if alone else "><"[k & 1] + sibling))
            if alone:
                break
            nodes = [hashlib.sha256("".join(nodes[k : k + 2]).encode()).hexdigest() for k in range(0, len(nodes), 2)]
            first, total = first // 2, -(-total // 2)
        out = pd.DataFrame(rows, columns=["level", "pos", "total", "digest", "step"]).astype({"digest": object, "step": object})
        out.insert(0, "tree", np.full(len(out), tree, object))
        return out

    return up


def hash_trees(leaves: DataFrame) -> tuple[DataFrame, int]:
    """All nodes of the trees over ``leaves`` (``tree``, ``pos``, ``total``, ``digest``), and the greatest height.

    A node's ``step`` names its sibling; only a tree's root, with a
    ``total`` of 1, has none.
    """
    level, found, current = 0, None, leaves.select("tree", "pos", "total", "digest")
    while True:
        block = F.shiftright("pos", BLOCK_LEVELS)
        grown = materialise(current.groupBy("tree", block.alias("block")).applyInPandas(climb(level), NODES), "nodes")
        level += BLOCK_LEVELS
        open_ends = F.col("step").isNull() & (F.col("total") > 1)
        complete = grown.where(~open_ends)
        found = complete if found is None else found.unionByName(complete)
        current = grown.where(open_ends)
        if current.isEmpty():
            return found, found.agg(F.coalesce(F.max("level"), F.lit(0))).first()[0]


def jump(rows: DataFrame, ways: DataFrame, distance: int) -> DataFrame:
    """Append to each row's ``proof`` that of the ancestor ``distance`` levels above it, if the tree goes on there."""
    onward = ways.select("tree", F.col("level").alias("_level"), F.col("pos").alias("_above"), F.col("proof").alias("_way"))
    at = rows.withColumn("_level", F.col("level") + distance).withColumn("_above", F.shiftright("pos", distance))
    return (
        at.join(onward, ["tree", "_level", "_above"], "left")
        .withColumn("proof", F.concat("proof", F.coalesce("_way", F.array().cast("array<string>"))))
        .drop("_level", "_above", "_way")
    )


def prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add to numbered leaves their ``proof`` up to their tree's root; also return each ``tree`` with its root, ``top``."""
    nodes, height = hash_trees(leaves)
    ways = nodes.where(F.col("step").isNotNull()).select("tree", "level", "pos", F.array("step").alias("proof"))
    rows = leaves.withColumn("level", F.lit(0)).withColumn("proof", F.array().cast("array<string>"))
    rows, distance = jump(rows, ways.where("level = 0"), 0), 1
    while distance < height:
        # Later rounds only land on multiples of the doubled distance.
        reached = ways.where(F.col("level") % (2 * distance) == distance)
        rows = jump(rows, reached, distance)
        ways = materialise(jump(ways.where((F.col("level") % (2 * distance) == 0) & (F.col("level") > 0)), reached, distance), "ways")
        distance *= 2
    return rows.drop("level"), nodes.where(F.col("step").isNull()).select("tree", F.col("digest").alias("top"))


def build_manifest(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Build the hash trees over ``rows`` and give every row its proof.

    ``rows`` has the digest of each row as ``leaf``.  Rows of equal ``group``
    form a tree, in ascending ``order`` (nulls first, ties by digest); the
    trees' roots, by ascending ``group`` (null first), form the last tree.
    Returns the columns of ``rows`` with ``subroot``, ``root`` and ``proof``,
    the steps from leaf to root that ``fold_proof`` takes.  Repeated rows are
    leaves of their own; an empty table gives no rows.
    """
    value = F.col(f"row.{group}").cast("string")
    tree = F.when(value.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), value))
    keys = [f"_key{k}" for k in range(len(order))]
    leaves = number_leaves(
        rows.select(F.struct(*rows.columns).alias("row")).select(
            "row", tree.alias("tree"), F.col("row.leaf").alias("digest"), *[F.col(f"row.{c}").alias(k) for c, k in zip(order, keys)]
        ), keys,
    )
    proven, tops = prove(leaves.drop(*keys))
    branches = number_leaves(tops.select(F.lit("").alias("tree"), F.col("tree").alias("branch"), F.col("top").alias("digest")), ["branch"])
    joined, root = prove(branches)
    upper = materialise(
        joined.join(root, "tree").select(
            F.col("branch").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("proof").alias("rest")
        ),
        "roots",
    )
    return proven.join(upper, "tree").select("row.*", "subroot", "root", F.concat("proof", "rest").alias("proof"))
