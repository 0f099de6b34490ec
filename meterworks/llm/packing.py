"""Packing of tokenised documents into sequences of fixed length.

Only the histogram of piece lengths matters for the plan, and it has at most
``capacity`` entries however large the corpus.  The configuration linear
program asks how often to use each way of filling a sequence so that every
length is covered; multiplicative weights solve it, with a knapsack dynamic
program finding the best fillings under the current prices.  The fractional
answer is rounded down and the pieces left over are packed best fit.
Pieces then take the planned places in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.llm.tokens import TEXTS_PER_BATCH, token_bytes
from meterworks.session import session_settings
from meterworks.sources.sinks import materialise
from meterworks.sources.tables import read_table

SEPARATOR = 2


# Price of leaving one place empty, in places filled: fillings are full wherever lengths allow it.
WASTE = 20.0
#: How a sequence is filled: how many pieces of each length.
Filling = dict[int, int]


def best_completions(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For every room up to ``capacity``, the length that the best filling of it takes next; 0 leaves a place empty."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1] - WASTE
        if usable[room]:
            values = prices[: usable[room]] + best[room - lengths[: usable[room]]]
            k = int(values.argmax())
            if values[k] > best[room]:
                best[room], taken[room] = values[k], lengths[k]
    return taken


def solve_configurations(
    counts: np.ndarray, capacity: int, weights: np.ndarray, rate: float, rounds: int = 40
) -> list[tuple[Filling, float]]:
    """Fillings and how often to use each, fractions allowed, so that every length is about covered.

    Each round prices the lengths, and every length asks for the best filling
    that has it, in proportion to the places it needs.  A length covered
    more than its pieces need gets cheaper, one that lags behind dearer, by a
    factor of up to ``exp(rate)`` a round.  ``weights`` has these factors'
    logarithms and is updated, so that a later call goes on from there.
    """
    lengths = np.flatnonzero(counts)
    needed = counts[lengths].astype(float)
    place = np.zeros(capacity + 1, int)
    place[lengths] = np.arange(len(lengths))
    used: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        taken = best_completions(lengths, lengths * np.exp(weights), capacity).tolist()
        covered = np.zeros(len(lengths))
        for length, pieces in zip(lengths.tolist(), needed.tolist()):
            filling, room = [length], capacity - length
            while room:
                if taken[room]:
                    filling.append(taken[room])
                room -= taken[room] or 1
            times = pieces * length / capacity / rounds
            np.add.at(covered, place[filling], times)
            key = tuple(sorted(filling))
            used[key] = used.get(key, 0.0) + times
        weights -= rate * np.clip(covered * rounds / needed - 1, -1, 1)
    often = sorted(used.items(), key=lambda item: (-item[1], item[0]))
    return [(dict(Counter(filling)), times) for filling, times in often]


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """Pack pieces, longest first, each into the fullest sequence that has room.

    Sequences filled alike are handled together, so the time depends on the
    number of lengths, not of pieces.  Returns fillings and their numbers.
    """
    groups: dict[int, list[tuple[Filling, int]]] = {}
    rooms: list[int] = []

    def put(room: int, filling: Filling, times: int) -> None:
        if times and room not in groups:
            groups[room] = []
            insort(rooms, room)
        if times:
            groups[room].append((filling, times))

    for length in np.flatnonzero(counts)[::-1].tolist():
        pieces = int(counts[length])
        while pieces:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                filling, times = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[k]
            else:
                room, filling, times = capacity, {}, pieces
            each = room // length
            whole = min(times, pieces // each)
            put(room - each * length, filling | {length: each}, whole)
            pieces -= whole * each
            if whole < times and pieces:  # fewer pieces than one more sequence has room for
                put(room - pieces * length, filling | {length: pieces}, 1)
                whole, pieces = whole + 1, 0
            if filling:
                put(room, filling, times - whole)
    return [group for same in groups.values() for group in same]


def round_configurations(solution: list[tuple[Filling, float]], counts: np.ndarray, capacity: int, share: float) -> list[tuple[Filling, int]]:
    """Use each filling ``share`` of its times, rounded down, and pack the pieces left over best fit."""
    left, chosen = counts.copy(), []
    for filling, times in solution:
        whole = min(int(times * share + 1e-6), *(int(left[length]) // repeats for length, repeats in filling.items()))
        if whole:
            chosen.append((filling, whole))
            for length, repeats in filling.items():
                left[length] -= whole * repeats
    return chosen + best_fit(left, capacity)


def fill_sequences(counts: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """The fewest sequences found for all pieces, as fillings and their numbers.

    Large steps find the prices, small ones solve the program from there.
    Each solution is rounded with more or less left to best fit.  The search ends early when the
    places needed prove that no packing has fewer sequences.
    """
    best, fewest, weights = [], None, np.zeros(np.count_nonzero(counts))
    least = -(-int((counts * np.arange(capacity + 1)).sum()) // capacity)
    for rate in (0.1, 0.025):
        if fewest == least or not least:
            break
        solution = solve_configurations(counts, capacity, weights, rate)
        for share in np.linspace(1, 0.1, 10):
            rounded = round_configurations(solution, counts, capacity, share)
            sequences = sum(times for _, times in rounded)
            if fewest is None or sequences < fewest:
                best, fewest = rounded, sequences
    return best


@dataclass(frozen=True)
class PackingPlan:
    """Places by length and rank: runs of pieces of one length that share a filling.

    Rows are sorted by (length, first_rank).  In a run, ``per_sequence``
    pieces go side by side into each sequence from ``first_sequence`` on,
    starting at ``offset``.
    """

    length: np.ndarray
    first_rank: np.ndarray
    per_sequence: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = np.int64(1) << 48
        run = np.searchsorted(self.length * width + self.first_rank, length * width + rank, "right") - 1
        nth, k = rank - self.first_rank[run], self.per_sequence[run]
        return self.first_sequence[run] + nth // k, self.offset[run] + nth % k * length


def plan_packing(counts: np.ndarray, capacity: int) -> PackingPlan:
    """Plan the sequences for ``counts[length]`` pieces of each length up to ``capacity``."""
    chosen = fill_sequences(counts.astype(np.int64), capacity)
    runs, ranks, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for filling, times in chosen:
        offset = 0
        for length, repeats in filling.items():
            runs.append((length, ranks[length], repeats, sequence, offset))
            ranks[length] += times * repeats
            offset += length * repeats
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return PackingPlan(*table.T, sequences=sequence)


def cut_pieces(docs: DataFrame, tokens: Column, capacity: int) -> DataFrame:
    """One row per piece of each document, its other columns kept.

    A document is its tokens and one separator.  Longer ones than
    ``capacity`` are cut into full pieces; what is left over comes first.
    Adds ``piece``, ``start``, ``length`` and ``token_ids`` (four bytes each).
    """
    end = F.lit(SEPARATOR.to_bytes(4, "little"))
    whole = docs.withColumn("_ids", F.concat(tokens, end)).withColumn("_n", (F.octet_length("_ids") / 4).cast("long"))
    first = (F.col("_n") - 1) % capacity + 1
    pieces = whole.withColumn("piece", F.explode(F.sequence(F.lit(0), ((F.col("_n") - 1) / capacity).cast("int"))))
    at_start = F.col("piece") == 0
    return (
        pieces.withColumn("start", F.when(at_start, F.lit(0).cast("long")).otherwise(first + (F.col("piece") - 1) * capacity))
        .withColumn("length", F.when(at_start, first).otherwise(F.lit(capacity).cast("long")))
        .withColumn("token_ids", F.substring("_ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))
        .drop("_ids", "_n")
    )


def rank_in_part(length: Column, capacity: int) -> Column:
    """How many earlier rows of the same partition have the same ``length``."""

    @F.pandas_udf("long")
    def rank(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(capacity + 1, np.int64)
        for lengths in batches:
            yield lengths.groupby(lengths).cumcount() + seen[lengths]
            seen += np.bincount(lengths, minlength=capacity + 1)

    return rank(length)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces of equal length are interchangeable, so each only needs its rank
    among them: its rank within the part of the table it lies in, plus the
    pieces of that length in earlier parts.  No task sees all pieces of one
    length, and only counts are shuffled, not the pieces with their tokens.
    """
    spark = pieces.sparkSession
    with session_settings(spark, spark_sql_execution_arrow_maxRecordsPerBatch=TEXTS_PER_BATCH):
        parts = materialise(
            pieces.withColumn("_part", F.spark_partition_id()).withColumn("_rank", rank_in_part(F.col("length"), capacity)), "pieces"
        )
    per_part = parts.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = materialise(per_part.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in before.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = spark.sparkContext.broadcast(plan_packing(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (
        parts.join(before, ["length", "_part"])
        .withColumn("_place", place("length", F.col("_before") + F.col("_rank")))
        .select(*[c for c in pieces.columns], "_place.sequence_id", "_place.offset")
    )


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every row's text; repeated rows are packed each on their own.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``token_ids`` (the
    piece's ids, four little-endian bytes each), ``ids_crc32`` (of these
    bytes), ``sequence_id`` and ``offset``.  The pieces of one sequence,
    joined by ``offset``, are its tokens.  Null and empty texts take one
    place, their separator.
    """
    pieces = cut_pieces(docs.select("doc_id", "text"), token_bytes(F.col("text"), tokenizer_dir), capacity)
    ids = pieces.select("doc_id", "piece", "start", "length", "token_ids")
    return pack_pieces(ids, capacity).withColumn("ids_crc32", F.crc32("token_ids"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of at most 1,024 tokens; of each piece's ids only the checksum."""
    return pack_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
