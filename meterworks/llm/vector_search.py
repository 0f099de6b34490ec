"""Approximate nearest neighbours by inner product, over many small graphs.

The vectors are dealt into shards of bounded size, and each shard gets a
navigable small-world graph of its own, stored as one row of flat arrays.
Every block of queries searches every shard; the best of all shards remain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.llm.graph_search import build_graph, search_graph
from meterworks.session import session_settings
from meterworks.sources.sinks import materialise
from meterworks.sources.tables import read_table

SHARD_ROWS = 16_384
BLOCK_ROWS = 2_048
INDEX = "width int, shard int, vectors binary, sizes array<int>, ids array<long>, layers array<binary>"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and one that isn't zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return finite & F.exists(vector, lambda v: v != 0)


def on_sphere(data: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes them equally long.

    The largest inner product with a query is then the smallest distance.
    """
    x = data.astype(np.float64)
    square = (x * x).sum(1)
    rest = np.sqrt(np.maximum(square.max() - square, 0))
    return (np.concatenate([x, rest[:, None]], 1) / np.sqrt(square.max())).astype(np.float32)


def index_shard(links: int, width: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        # A fixed order makes the graph the same however the rows arrive.
        shard = shard.sort_values("v", key=lambda column: column.map(lambda v: v.tobytes()))
        data = np.stack(shard["v"].to_numpy()).astype("<f4")
        data, ids = (a[np.random.default_rng(0).permutation(len(data))] for a in (data, shard["ids"].to_numpy()))
        return pd.DataFrame({
            "width": shard["width"].iloc[:1].to_numpy(), "shard": shard["shard"].iloc[:1].to_numpy(), "vectors": [data.tobytes()],
            "sizes": [np.fromiter(map(len, ids), np.int32, len(ids))], "ids": [np.concatenate(list(ids))],
            "layers": [[layer.tobytes() for layer in build_graph(on_sphere(data), links, width)]],
        })

    return build


def build_index(vectors: DataFrame, copies: int, links: int = 32, width: int = 64) -> DataFrame:
    """Index all usable rows of ``vectors`` (``vec_id``, ``embedding``); one row per shard.

    Equal vectors are one node, which keeps their ``copies`` smallest ids:
    more can't be among the nearest ``copies``.  Vectors of different
    lengths are never compared and lie in different shards.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<float>").alias("v")
    )
    nth = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    nodes = materialise(
        rows.withColumn("nth", nth).where(F.col("nth") <= copies).groupBy("v")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("width", F.size("v")),
        "distinct_vectors",
    )
    # Shards are small in bytes but costly: each gets a task.
    with session_settings(vectors.sparkSession, spark_sql_adaptive_coalescePartitions_enabled="false"):
        return materialise(
            deal(nodes, "shard", SHARD_ROWS).groupBy("width", "shard").applyInPandas(index_shard(links, width), INDEX),
            "vector_index",
        )


def deal(rows: DataFrame, part: str, size: int) -> DataFrame:
    """Number parts of about ``size`` rows of one vector length (``width``) by the vector's hash."""
    parts = rows.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / size).alias("_parts"))
    dealt = rows.join(F.broadcast(parts), "width").withColumn(part, F.pmod(F.xxhash64("v"), "_parts").cast("int"))
    return dealt.drop("_parts")


def pack_queries(part: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({
        "width": part["width"].iloc[:1].to_numpy(), "block": part["block"].iloc[:1].to_numpy(),
        "queries": [part["query"].to_numpy()], "asked": [np.stack(part["v"].to_numpy()).astype("<f4").tobytes()],
    })


def best_of_shard(nearest: int, search_width: int):
    """Search one shard for a block of queries and return each query's ``nearest`` rows."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                data = np.frombuffer(row.vectors, "<f4").reshape(-1, row.width)
                asked = np.frombuffer(row.asked, "<f4").reshape(-1, row.width)
                layers = [np.frombuffer(b, np.int32) for b in row.layers]
                layers = [layer.reshape(-1, len(layers[-1]) // len(data)) for layer in layers]
                ends = np.cumsum(row.sizes)
                sphere = on_sphere(data)
                for k in range(0, len(asked), 512):
                    x = asked[k : k + 512].astype(np.float64)
                    unit = x / np.sqrt((x * x).sum(1))[:, None]
                    found = search_graph(
                        sphere, layers, np.concatenate([unit, np.zeros((len(x), 1))], 1).astype(np.float32), search_width
                    )
                    query, place = np.nonzero(found >= 0)
                    node = found[query, place]
                    score = np.concatenate([
                        (x[query[c : c + 65_536]] * data[node[c : c + 65_536]]).sum(1) for c in range(0, len(node), 65_536)
                    ])
                    query, node, score = first_rows(query, score, row.ids[ends[node] - row.sizes[node]], nearest, node)
                    # Each node stands for all vectors equal to it.
                    size = row.sizes[node]
                    nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    ids = row.ids[np.repeat(ends[node] - size, size) + nth]
                    query, ids, score = first_rows(np.repeat(query, size), np.repeat(score, size), ids, nearest, ids)
                    yield pd.DataFrame({"query": row.queries[k + query], "vec_id": ids, "score": score})

    return search


def first_rows(
    query: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``most`` best rows: by score, highest first, then by id."""
    order = np.lexsort((ids, -score, query))
    query, score, values = query[order], score[order], values[order]
    start = np.searchsorted(query, query)
    keep = np.arange(len(query)) - start < most
    return query[keep], values[keep], score[keep]


def search_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, search_width: int = 192) -> DataFrame:
    """Find about the ``k`` rows of ``vectors`` with the largest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``; a row never finds its own
    ``vec_id``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the inner product in double precision; equal scores rank by
    ``vec_id``.  Null, empty and zero vectors and those with null or
    non-finite components take no part, as queries or as results.  Vectors of
    other lengths than the query's aren't compared with it.
    """
    spark, nearest = vectors.sparkSession, k + 1
    index = build_index(vectors, nearest)
    asked = queries.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<float>").alias("v")
    )
    # Equal queries are searched once.
    distinct = materialise(
        asked.select("v").distinct().withColumn("width", F.size("v")).withColumn("query", F.monotonically_increasing_id()), "queries"
    )
    blocks = materialise(
        deal(distinct, "block", BLOCK_ROWS).groupBy("width", "block")
        .applyInPandas(pack_queries, "width int, block int, queries array<long>, asked binary"),
        "query_blocks",
    )
    with session_settings(
        spark, spark_sql_adaptive_coalescePartitions_enabled="false", spark_sql_execution_arrow_maxRecordsPerBatch="4"
    ):
        shards = index.groupBy("width").agg(F.max("shard").alias("last"))
        sent = blocks.join(F.broadcast(shards), "width").withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("last")))
        )
        met = sent.join(index, ["width", "shard"]).repartition("width", "shard", "block")
        found = materialise(
            met.mapInPandas(best_of_shard(nearest, max(search_width, nearest)), "query long, vec_id long, score double"), "found"
        )
    order = [F.col("score").desc(), "vec_id"]
    best = (
        found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
        .where(F.col("place") <= nearest).groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    )
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.join(distinct.join(best, "query").select("v", "best"), "v")
        .select("query_id", F.posexplode(others).alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    vectors = read_table(spark, base_dir, "embeddings")
    return search_vectors(vectors.where(F.col("vec_id") % 20 == 0), vectors)
