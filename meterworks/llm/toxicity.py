"""Toxicity scores from logistic regression, trained by FTRL-proximal.

Features are the words, word pairs and pairs with one word skipped, hashed
into a fixed space; a document either has a feature or not.  FTRL-proximal
gives every coordinate its own learning rate, and its L1 term leaves most
weights at exactly zero, so the model is a short list of weights that is
safe to broadcast: never more than ``2 ** bits`` of them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.tokens import TEXTS_PER_BATCH
from meterworks.session import session_settings
from meterworks.sources.tables import read_table

WORDS = re.compile(r"\w+")
CACHED_WORDS = 100_000


class WordHashes(dict):
    """crc32 of each word, remembered; emptied when it holds ``CACHED_WORDS``."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return value


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([values[:1] == values[:1], values[1:] != values[:-1]])]


def feature_slots(text: str | None, bits: int, hashes: WordHashes) -> np.ndarray:
    """Slots of a text's words, word pairs and skip pairs, repeats included."""
    words = WORDS.findall((text or "").lower())
    h = np.fromiter(map(hashes.__getitem__, words), np.uint32, len(words))
    pairs = h[:-1] * np.uint32(0x85EBCA6B) ^ h[1:]
    skips = h[:-2] * np.uint32(0xC2B2AE35) ^ h[2:]
    # Multiplying by an odd constant spreads the hash into the upper bits.
    return np.concatenate([h, pairs, skips]) * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by slot; the last slot, ``2 ** bits``, is the intercept."""

    bits: int
    slots: np.ndarray
    weights: np.ndarray

    def score_column(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is toxic; null counts as empty."""
        spark = SparkSession.getActiveSession()
        model = spark.sparkContext.broadcast(self)

        # Arrow arrays hand out one text at a time; pandas would hold a copy of the whole batch.
        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            m = model.value
            dense = np.zeros((1 << m.bits) + 1)
            dense[m.slots] = m.weights
            hashes = WordHashes()
            for texts in batches:
                sums = []
                for text in texts:
                    slots = feature_slots(text.as_py(), m.bits, hashes)
                    sums.append(dense[distinct(slots[dense[slots] != 0])].sum())
                yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + dense[-1], -40, 40))))

        return scores(text)


def ftrl(
    rows: list[np.ndarray], labels: np.ndarray, bits: int, epochs: int, alpha: float, beta: float, l1: float, l2: float
) -> np.ndarray:
    """Weights after ``epochs`` passes of FTRL-proximal over rows of distinct slots.

    Both labels weigh the same in total, however rare one of them is.
    """
    size = (1 << bits) + 1
    rare = min(max(labels.mean(), 1e-3), 1 - 1e-3) if len(labels) else 0.5
    weight = np.where(labels == 1, 0.5 / rare, 0.5 / (1 - rare))
    z, n = np.zeros(size), np.zeros(size)

    def weights(i):
        zi = z[i]
        w = (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(zi) <= l1, 0.0, w)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            i = rows[r]
            w = weights(i)
            g = weight[r] * (1 / (1 + np.exp(-np.clip(w.sum(), -40, 40))) - labels[r])
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha
            z[i] += g - sigma * w
            n[i] += g * g
    return weights(np.arange(size))


def train_toxicity(
    labelled: DataFrame,
    bits: int = 20,
    epochs: int = 3,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 15.0,
    l2: float = 0.0,
) -> ToxicityModel:
    """Fit a model to ``labelled`` (``text``, ``toxic`` 0 or 1).

    FTRL reads its rows one after another, so one task fits the model; the
    caller bounds the number of rows.  Without rows every text scores 0.5.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            slots = [distinct(feature_slots(text, bits, hashes)).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"slots": slots, "toxic": batch["toxic"]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, labels = [], []
        for batch in batches:
            rows += [np.append(np.frombuffer(slots, np.uint32), np.uint32(1 << bits)) for slots in batch["slots"]]
            labels += batch["toxic"].tolist()
        w = ftrl(rows, np.array(labels, float), bits, epochs, alpha, beta, l1, l2)
        slots = np.flatnonzero(w)
        yield pd.DataFrame({"slot": slots, "weight": w[slots]})

    # A fixed order makes the model the same however the rows arrive.
    one = labelled.select("text", "toxic").mapInPandas(features, "slots binary, toxic int").repartition(1)
    with session_settings(labelled.sparkSession, spark_sql_execution_arrow_maxRecordsPerBatch=TEXTS_PER_BATCH):
        found = one.sortWithinPartitions(F.xxhash64("slots"), "toxic").mapInPandas(fit, "slot long, weight double").toPandas()
    return ToxicityModel(bits, found["slot"].to_numpy(np.int64), found["weight"].to_numpy(float))


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels are kept for evaluation."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_from_tables(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Fit to at most ``max_rows`` labelled documents outside the held-out third.

    The rows with the smallest hashes are taken; their ids are few enough to
    broadcast, so no text is shuffled but theirs.
    """
    sample = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select(F.col("doc_id").alias("_id"), "toxic")
        .orderBy(F.xxhash64("_id"), "_id", "toxic")
        .limit(max_rows)
    )
    return train_toxicity(
        docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("text", "toxic")
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score; ``predicted`` is 1 from a score of 0.7.

    ``held_out`` marks the documents whose labels the model never saw.  Null
    and empty texts get the score of a text without features.
    """
    docs = read_table(spark, base_dir, "documents")
    model = fit_from_tables(docs, read_table(spark, base_dir, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score_column(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
