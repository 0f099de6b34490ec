"""Near-duplicate vectors: every pair whose cosine reaches a threshold.

On unit vectors a cosine is a squared distance.  A random rotation spreads
it evenly over the dimensions, which are split into blocks.  If a pair's
distance stays within the budget, some block's share of it stays within the
budget divided by the number of blocks, so range joins on single blocks
find every pair; each candidate is then checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.tiles import label_groups, tile_links
from meterworks.sources.sinks import materialise
from meterworks.sources.tables import read_table

TILE_ROWS = 8_192
CANDIDATES = 65_536


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def rotated(data: np.ndarray) -> np.ndarray:
    """Rotated unit vectors of float rows."""
    x = data.astype(np.float64)
    return x / np.sqrt((x * x).sum(1))[:, None] @ rotation(x.shape[1])


def block_edges(width: int, blocks: int) -> np.ndarray:
    return np.linspace(0, width, min(blocks, width) + 1).astype(int)


def block_rows(blocks: int):
    """For each vector one row a block, keyed by the block's first coordinate.

    Short vectors have fewer blocks, each with a larger share of the distance
    budget; their keys shrink to match, so one radius fits all lengths.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["v"].map(len)):
                data = np.stack(same["v"].to_numpy()).astype("<f4")
                turned, edges = rotated(data), block_edges(width, blocks)
                scale = ((len(edges) - 1) / blocks) ** 0.5
                for block in range(len(edges) - 1):
                    yield pd.DataFrame({
                        "group": width * blocks + block, "key": turned[:, edges[block]] * scale, "id": same["id"],
                        "weight": same["copies"], "data": [row.tobytes() for row in data],
                    })

    return split


def close_vectors(cosine: float, blocks: int):
    """Comparison of two tiles of one block: the pairs this block answers for.

    A pair may come within the budget in several blocks; it belongs to the
    one in which it is closest, so no pair counts twice.
    """

    def compare(left, left_data, right, right_data, same, group) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        block = group % blocks
        x = np.frombuffer(left_data, "<f4").reshape(len(left), -1)
        y = x if same else np.frombuffer(right_data, "<f4").reshape(len(right), -1)
        u, edges = rotated(x), block_edges(x.shape[1], blocks)
        v = u if same else rotated(y)
        own = slice(edges[block], edges[block + 1])
        s, t = u[:, own].astype(np.float32), v[:, own].astype(np.float32)
        # |s-t|^2 <= limit as s.t - |t|^2/2 >= (|s|^2 - limit)/2, with room for rounding.
        limit = (2 - 2 * cosine) / (len(edges) - 1) + 1e-5
        floor, half = ((s * s).sum(1) - limit) / 2, (t * t).sum(1) / 2
        for k in range(0, len(s), 512):
            i, j = np.nonzero(s[k : k + 512] @ t.T - half >= floor[k : k + 512, None])
            i += k
            if same:
                i, j = i[i < j], j[i < j]
            for c in range(0, len(i), CANDIDATES):
                a, b = i[c : c + CANDIDATES], j[c : c + CANDIDATES]
                mine = np.add.reduceat((u[a] - v[b]) ** 2, edges[:-1], axis=1).argmin(1) == block
                a, b = a[mine], b[mine]
                p, q = x[a].astype(np.float64), y[b].astype(np.float64)
                close = (p * q).sum(1) / np.sqrt((p * p).sum(1) * (q * q).sum(1)) >= cosine
                yield a[close], b[close]

    return compare


def link_embeddings(vectors: DataFrame, cosine: float = 0.95, blocks: int = 4) -> DataFrame:
    """Count each vector's near duplicates and find the groups they form.

    ``vectors`` has ``vec_id`` and ``embedding`` (floats).  Returns one row
    per row: ``vec_id``, ``n_links`` (other vectors at ``cosine`` or more),
    ``component_id`` (the smallest ``vec_id`` reachable, itself included) and
    ``kept`` (whether that is its own).  A vector that is null, empty, zero
    or holds null or non-finite components links with nothing; nor do rows
    without ``vec_id`` or vectors of different lengths.  Equal vectors are
    compared with others once.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<float>")).alias("v"))
    distinct = materialise(
        rows.where(F.col("v").isNotNull()).groupBy("v")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()),
        "distinct_vectors",
    )
    in_blocks = distinct.select("id", "copies", "v").mapInPandas(
        block_rows(blocks), "group int, key double, id long, weight long, data binary"
    )
    radius = ((2 - 2 * cosine) / blocks) ** 0.5 + 1e-6
    links = tile_links(in_blocks, radius, close_vectors(cosine, blocks), TILE_ROWS)
    groups = label_groups(distinct, links)
    return (
        rows.join(groups, "v", "left")
        .select(
            "vec_id",
            F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
            F.coalesce("group_first", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more."""
    return link_embeddings(read_table(spark, base_dir, "embeddings"))
