"""Spelling variants: words one edit apart, led back to their most common form.

Two words are a single insertion, deletion or replacement apart when their
common prefix and common suffix together reach the longer word's length
minus one.  One of the two then spans half the word, so only words that
share half of their letters, at either end, need comparing.  Words are
sorted by that half and cut into tiles; numpy compares the padded code
points of whole blocks at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.session import session_settings
from meterworks.sources.sinks import materialise

LETTERS = "[a-zÀ-ÿ]+"
TILE_ROWS = 2_048
TILE_CELLS = 1 << 20
BLOCK_ROWS = 64


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every maximal run of Latin letters, A to Z in lower case.

    Null and empty texts have none.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def shared_ends(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of ``left`` with each row of ``right``."""
    alive = np.ones((len(left), len(right)), bool)
    length = np.zeros(alive.shape, np.int32 if left.shape[1] > 255 else np.uint8)
    for a, b in zip(left.T, right.T):
        alive &= a[:, None] == b
        if not alive.any():
            break
        length += alive
    return length


class Tile:
    """Words of neighbouring halves as code points, aligned at the start and at the end."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, longest: int, at_end: int):
        width = max(map(len, words))
        self.words, self.counts, self.longest, self.at_end = words, counts, longest, at_end
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.front = np.array(words, f"U{width}").view(np.uint32).reshape(-1, width)
        self.back = np.array([w[::-1] for w in words], f"U{width}").view(np.uint32).reshape(-1, width)

    def halves(self) -> np.ndarray:
        """Number of each row's half, counted from 0 in row order."""
        half = (self.back if self.at_end else self.front)[:, : self.longest // 2]
        return np.concatenate([[0], np.cumsum((half[1:] != half[:-1]).any(1))])

    def near(self, rows: slice, other: Tile, others: slice) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of single edits whose longer word has ``longest`` letters.

        A pair that shares half of its letters at both ends belongs to its start.
        """
        width = min(self.front.shape[1], other.front.shape[1])
        prefix = shared_ends(self.front[rows, :width], other.front[others, :width])
        suffix = shared_ends(self.back[rows, :width], other.back[others, :width])
        longer = np.maximum(self.sizes[rows, None], other.sizes[None, others])
        own = (prefix < self.longest // 2) if self.at_end else (prefix >= self.longest // 2)
        i, j = np.nonzero(own & (longer == self.longest) & (prefix.astype(np.int64) + suffix >= longer - 1))
        return i + rows.start, j + others.start


def best_near(tile: Tile, i: np.ndarray, other: Tile, j: np.ndarray) -> pd.DataFrame:
    """Of each word of ``tile`` with near words: their number and the most common of them."""
    order = np.lexsort((j, -other.counts[j], i))
    i, j = i[order], j[order]
    first = np.flatnonzero(np.diff(i, prepend=-1))
    return pd.DataFrame({
        "word": tile.words[i[first]], "near": np.diff(first, append=len(i)),
        "less": -other.counts[j[first]], "form": other.words[j[first]],
    })


def compare_tile(tile: Tile) -> Iterator[pd.DataFrame]:
    """All near pairs within a tile, block by block."""
    half = tile.halves()
    for k in range(0, len(half), BLOCK_ROWS):
        end = min(k + BLOCK_ROWS, len(half))
        start, stop = np.searchsorted(half, half[k]), np.searchsorted(half, half[end - 1], "right")
        i, j = tile.near(slice(k, end), tile, slice(int(start), int(stop)))
        same = (half[i] == half[j]) & (i != j)
        yield best_near(tile, i[same], tile, j[same])


def compare_tiles(left: Tile, right: Tile) -> Iterator[pd.DataFrame]:
    """All near pairs between two tiles, which share the last half of the one and the first of the other."""
    tail, head = left.halves(), right.halves()
    start, stop = int(np.searchsorted(tail, tail[-1])), int(np.searchsorted(head, 0, "right"))
    for k in range(start, len(tail), BLOCK_ROWS):
        i, j = left.near(slice(k, min(k + BLOCK_ROWS, len(tail))), right, slice(0, stop))
        yield best_near(left, i, right, j)
        yield best_near(right, j, left, i)


def cut_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted words into tiles of one ``longest`` and one end, bounded in rows and in letters."""
    number, rest = TaskContext.get().partitionId() << 32, None
    for batch in chain(batches, [None]):
        if batch is not None:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        while rest is not None and len(rest):
            longest, at_end = rest["longest"].iat[0], rest["at_end"].iat[0]
            same = int(((rest["longest"] == longest) & (rest["at_end"] == at_end)).to_numpy().cumprod().sum())
            limit = max(1, min(TILE_ROWS, TILE_CELLS // int(longest)))
            if same < limit and same == len(rest) and batch is not None:
                break
            tile, rest = rest.iloc[: min(same, limit)], rest.iloc[min(same, limit) :]
            yield pd.DataFrame({
                "tile": [number], "longest": [longest], "at_end": [at_end],
                "first": tile["half"].iloc[:1].to_numpy(object), "last": tile["half"].iloc[-1:].to_numpy(object),
                "words": [tile["word"].tolist()], "counts": [tile["n"].tolist()],
            })
            number += 1


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Count each word's near words and find the most common one.

    ``vocabulary`` has distinct words (``word``) and their counts (``n``).
    Returns ``word``, ``n_near``, and ``best`` (``n`` and ``word``; of
    equally common words the first in code point order) for words that have any.
    Words of letters only; one without a single near word has no row.
    """
    longest = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest")
    sided = vocabulary.select("word", "n", longest).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("at_end"))
    size = (F.col("longest") / 2).cast("int")
    half = F.when(F.col("at_end") == 0, F.left("word", size)).otherwise(F.right("word", size))
    order = ["longest", "at_end", "half", "word"]
    tiles = materialise(
        sided.withColumn("half", half).repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
            cut_tiles,
            "tile long, longest int, at_end int, first string, last string, words array<string>, counts array<long>",
        ),
        "word_tiles",
    )
    borders = tiles.select("tile", "longest", "at_end", F.explode(F.array_distinct(F.array("first", "last"))).alias("half"))
    # Only a half that crosses a tile's border brings two tiles together.
    apart = (
        borders.alias("a").join(borders.alias("b"), ["longest", "at_end", "half"]).where("a.tile < b.tile")
        .select(F.col("a.tile").alias("a"), F.col("b.tile").alias("b"))
    )
    pairs = apart.unionByName(tiles.select(F.col("tile").alias("a"), F.col("tile").alias("b")))
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("tile"))
    met = tiles.join(sides, "tile").select("a", "b", "tile", "longest", "at_end", "words", "counts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = None
        for batch in batches:
            for a, b, number, longest, at_end, words, counts in batch.itertuples(index=False):
                tile = Tile(np.asarray(words, object), np.asarray(counts, np.int64), longest, at_end)
                if a == b:
                    yield from compare_tile(tile)
                elif number == a:
                    first = tile
                else:
                    yield from compare_tiles(first, tile)

    with session_settings(vocabulary.sparkSession, spark_sql_execution_arrow_maxRecordsPerBatch="16"):
        found = materialise(
            met.repartition("a", "b").sortWithinPartitions("a", "b", "tile")
            .mapInPandas(compare, "word string, near long, less long, form string"),
            "near_words",
        )
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("less", "form")).alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.form").alias("word")).alias("best")
    )


def last_forms(links: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a word without one: ``word`` and ``root``.

    Each round doubles the steps taken; forms must not lead back to a word.
    """
    steps = links.select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialise(steps.join(onward, "root", "left"), "forms")
        steps = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return steps


def group_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Find the spelling that each word is a variant of.

    ``words`` has one row per occurrence (``word``).  Words of at least
    ``min_length`` letters and ``min_count`` occurrences count.  A word's
    ``form`` is its most common near word, if that is at least ``ratio``
    times as common; ``root`` is where its forms lead in the end.  Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  Null
    words are left out; an empty table gives no rows.
    """
    vocabulary = materialise(
        words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count),
        "vocabulary",
    )
    common = F.col("best.n") >= F.col("n") * ratio
    formed = materialise(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.word")).alias("form"), F.when(common, F.col("best.n")).alias("form_n"),
        ),
        "variants",
    )
    roots = last_forms(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
