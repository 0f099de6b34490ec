"""Exact comparison of rows tile by tile, for joins that no equality key serves.

Rows are sorted by a number that two linked rows can't differ in by more
than a radius, and cut into tiles: a few thousand rows packed into one.
Only tiles whose ranges come within the radius meet, each pair in a task of
its own choice, where numpy compares them.  Links are counted and reduced to
one row per linked item there; pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators.graph import link_components
from meterworks.session import session_settings
from meterworks.sources.sinks import materialise

#: (left ids, left data, right ids, right data, one tile with itself, group) -> indexes of linked rows, in parts.
Compare = Callable[[np.ndarray, bytes, np.ndarray, bytes, bool, int], Iterator[tuple[np.ndarray, np.ndarray]]]


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees that links ``a``-``b`` connect; the smallest index is the root."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def cut_tiles(rows: DataFrame, tile_rows: int) -> DataFrame:
    """Pack rows into tiles, sorted by key.

    ``rows``: ``group`` int, ``key`` double, ``id`` long, ``weight`` long and ``data`` binary.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        rest = None
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            while rest is not None and len(rest):
                same = int(np.searchsorted(rest["group"].to_numpy(), rest["group"].iat[0], "right"))
                if same < tile_rows and same == len(rest) and batch is not None:
                    break
                tile, rest = rest.iloc[: min(same, tile_rows)], rest.iloc[min(same, tile_rows) :]
                yield pd.DataFrame({
                    "tile": [number], "group": [tile["group"].iat[0]],
                    "low": [tile["key"].iat[0]], "high": [tile["key"].iat[-1]],
                    "ids": [tile["id"].to_numpy(np.int64).tobytes()],
                    "weights": [tile["weight"].to_numpy(np.int64).tobytes()], "data": [b"".join(tile["data"])],
                })
                number += 1

    ordered = rows.select("group", "key", "id", "weight", "data").repartitionByRange("group", "key", "id")
    return materialise(
        ordered.sortWithinPartitions("group", "key", "id").mapInPandas(
            cut, "tile long, group int, low double, high double, ids binary, weights binary, data binary"
        ),
        "tiles",
    )


def tile_links(rows: DataFrame, radius: float, compare: Compare, tile_rows: int) -> DataFrame:
    """Compare all rows of a group whose keys differ by ``radius`` at most.

    Returns (``id``, ``root``, ``links``): for each pair of tiles, every row
    linked to another, the first row it hangs together with there, and the
    weight of the rows it is linked to.  The sum of ``links`` by ``id`` is the full count, and
    the ``id``-``root`` links have the components of all links.
    """
    spark = rows.sparkSession
    tiles = cut_tiles(rows, tile_rows)
    cell = lambda x: F.floor(x / F.lit(radius)).cast("long")
    bounds = tiles.select("tile", "group", "low", "high")
    # Tiles that may hold a pair within the radius share a cell of that width.
    own = bounds.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    near = bounds.withColumn(
        "cell", F.explode(F.sequence(cell(F.col("low") - radius), cell(F.col("high") + radius)))
    )
    pairs = (
        own.alias("a").join(near.alias("b"), ["group", "cell"])
        .where("a.tile <= b.tile").where((F.col("b.low") - F.col("a.high") <= radius) & (F.col("a.low") - F.col("b.high") <= radius))
        .select(F.col("a.tile").alias("a"), F.col("b.tile").alias("b")).distinct()
    )
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("tile"))
    met = tiles.join(sides, "tile").select("a", "b", "tile", "group", "ids", "weights", "data")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = None
        for batch in batches:
            for a, b, tile, group, ids, weights, data in batch.itertuples(index=False):
                row = np.frombuffer(ids, np.int64), data
                weight = np.frombuffer(weights, np.int64)
                if a != b and tile == a:
                    first, first_weight = row, weight
                    continue
                left = row if a == b else first
                nodes = left[0] if a == b else np.concatenate([left[0], row[0]])
                weight = weight if a == b else np.concatenate([first_weight, weight])
                shift = 0 if a == b else len(left[0])
                root, count = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
                for i, j in compare(*left, *row, a == b, group):
                    j = j + shift
                    for own, other in ((i, j), (j, i)):
                        count += np.bincount(own, weight[other], len(nodes)).astype(np.int64)
                    join_roots(root, i, j)
                linked = np.flatnonzero(count)
                yield pd.DataFrame({"id": nodes[linked], "root": nodes[root[linked]], "links": count[linked]})

    # Tiles are large: few rows per Arrow batch keep a task's memory small.
    with session_settings(spark, spark_sql_execution_arrow_maxRecordsPerBatch="16"):
        return materialise(
            met.repartition("a", "b").sortWithinPartitions("a", "b", "tile").mapInPandas(links, "id long, root long, links long"),
            "links",
        )


def label_groups(items: DataFrame, links: DataFrame) -> DataFrame:
    """Add to each item (``id``, ``first``, ...) what its links say.

    ``links`` becomes the item's total and ``group_first`` the smallest
    ``first`` of all items it reaches, itself included.
    """
    parts = link_components(links, "id", "root").withColumnRenamed("node", "id")
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    placed = materialise(
        items.join(parts, "id", "left").join(totals, "id", "left")
        .withColumn("component", F.coalesce("component", "id")).withColumn("links", F.coalesce("links", F.lit(0))),
        "placed",
    )
    firsts = materialise(placed.groupBy("component").agg(F.min("first").alias("group_first")), "firsts")
    return materialise(placed.join(firsts, "component").drop("component"), "groups")
