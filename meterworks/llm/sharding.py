"""Shards of equal row counts from a consistent-hash ring with bounded loads.

The ring has 65,536 cells.  Every shard owns many points (virtual nodes) on
it, and a document belongs to the first point clockwise of its own cell.  No
shard may hold more than its share, so documents that reach a full shard go
on clockwise until one has room.  Who goes on depends only on how many
documents each cell holds, so the walk is planned from those counts: at most
65,536 numbers, whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.sources.tables import read_table

CELL_BITS = 16


def ring_cell(*keys: str | Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - CELL_BITS).cast("int")


def ring_points(spark: SparkSession, shards: int, points: int) -> list[tuple[int, int]]:
    """(cell, shard) of every point, clockwise."""
    nodes = spark.range(shards).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(points))))
    return sorted((r[0], r[1]) for r in nodes.select(ring_cell("n", "id"), F.col("id").cast("int")).collect())


def walk_clockwise(counts: dict[int, int], ring: list[tuple[int, int]], room: list[int]) -> list[tuple[int, ...]]:
    """Send each cell's documents on until a shard has room.

    Returns rows (cell, first rank, end rank, shard, first slot).  In each
    turn every cell offers what it has left to one point, the next clockwise.
    ``room`` has one entry a shard and sums to the number of documents.
    """
    cells = [cell for cell, _ in ring]
    at = {cell: bisect_left(cells, cell) for cell in counts}
    left, filled, runs, turn = dict(sorted(counts.items())), [0] * len(room), [], 0
    while left:
        for cell in list(left):
            shard = ring[(at[cell] + turn) % len(ring)][1]
            taken = min(left[cell], room[shard] - filled[shard])
            if taken:
                rank = counts[cell] - left[cell]
                runs.append((cell, rank, rank + taken, shard, filled[shard]))
                filled[shard] += taken
                left[cell] -= taken
                if not left[cell]:
                    del left[cell]
        turn += 1
    return runs


def assign_shards(docs: DataFrame, shards: int = 40, points: int = 64) -> DataFrame:
    """Deal the rows of ``docs`` to ``shards`` shards whose counts differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, plus 16),
    ``text_crc32``, ``law`` (``rows``), ``shard``, ``slot`` (from 0, without
    gaps) and ``grown_shard`` (null: what moves when a shard joins depends on
    the other documents too).  A null text has no bytes.  Rows that share a
    ``doc_id``, or have none, are placed each on their own.
    """
    spark = docs.sparkSession
    counts = {r[0]: r[1] for r in docs.groupBy(ring_cell("doc_id").alias("cell")).count().collect()}
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    runs = spark.createDataFrame(
        walk_clockwise(counts, ring_points(spark, shards, points), room),
        "cell int, first_rank long, end_rank long, shard int, first_slot long",
    )
    keyed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(16)).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        ring_cell("doc_id").alias("cell"),
    )
    ranked = keyed.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32")) - 1)
    # At most one run a cell and a few more a shard: small enough to broadcast.
    return ranked.join(
        F.broadcast(runs), (ranked["cell"] == runs["cell"]) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    ).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in shards 0 to 39."""
    return assign_shards(read_table(spark, base_dir, "documents"))
