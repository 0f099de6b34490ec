"""Mixing of sources to target weights by Poisson replication.

Each document is repeated a random number of times, drawn from a Poisson
distribution whose mean is its source's target repetition rate.  The draw
inverts the distribution at a number hashed from the document, so every run
and every executor draws the same, and no source is ever gathered or sorted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.sources.sinks import materialise
from meterworks.sources.tables import read_table


def poisson_quantiles(rate: float, u: np.ndarray) -> np.ndarray:
    """The smallest count whose cumulative Poisson probability exceeds ``u``."""
    if not rate > 0:
        return np.zeros(len(u), np.int64)
    # Ten standard deviations either side hold all but 1e-20 of the probability.
    low = max(0, int(rate - 10 * rate**0.5 - 10))
    k = np.arange(low, int(rate + 10 * rate**0.5 + 30))
    steps = np.log(rate) - np.log(np.maximum(k[1:], 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.exp(logs - logs.max())
    return low + np.searchsorted(np.cumsum(weights / weights.sum()), u, "right").clip(0, len(k) - 1)


def poisson_count(rate: Column, u: Column) -> Column:
    @F.pandas_udf("int")
    def count(rates: pd.Series, us: pd.Series) -> pd.Series:
        counts = np.zeros(len(rates), np.int64)
        for value in rates.unique():
            same = (rates == value).to_numpy()
            counts[same] = poisson_quantiles(value, us.to_numpy()[same])
        return pd.Series(counts)

    return count(rate, u)


def uniform(*keys: str | Column) -> Column:
    """A number from 0 up to 1, hashed from ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def source_rates(docs: DataFrame, exponent: float) -> DataFrame:
    """Per source its share of the text (``share``), target ``weight`` and repetition ``rate``.

    Weights are proportional to ``share ** exponent``: 1 keeps the corpus as
    it is, 0 gives every source the same amount of text.  Rates keep the
    total amount of text.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    total = F.broadcast(sizes.agg(F.sum("size").alias("total")))
    shares = sizes.crossJoin(total).select("source", (F.col("size") / F.col("total")).alias("share"))
    scale = F.broadcast(shares.agg(F.sum(F.pow("share", F.lit(exponent))).alias("scale")))
    return (
        shares.crossJoin(scale)
        .withColumn("weight", F.pow("share", F.lit(exponent)) / F.col("scale"))
        .select("source", "share", "weight", (F.col("weight") / F.col("share")).alias("rate"))
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document by its source's ``rate`` and shuffle the copies globally.

    ``rates`` has ``source`` and ``rate``; sources it doesn't list are left
    out.  Null is a source like any other.  Returns the columns of ``docs``
    and ``copy``, from 1, which replaces a column of that name.  Rows equal in ``doc_id`` and text are repeated
    equally often.
    """
    known = rates.select(F.col("source").alias("_source"), F.col("rate").alias("_rate"))
    key = [F.col("doc_id"), F.xxhash64("text")]
    copies = (
        docs.join(known, docs["source"].eqNullSafe(known["_source"]))
        .withColumn("_n", poisson_count(F.col("_rate"), uniform(F.lit(seed), *key)))
        .where("_n > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), "copy", *key))
    )
    return copies.repartitionByRange("_place").sortWithinPartitions("_place").select(*[c for c in docs.columns if c != "copy"], "copy")


def mix_to_target(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Mix with weights that lift small sources, keeping the amount of text."""
    return mix_sources(docs, materialise(source_rates(docs, exponent), "rates"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, repeated to their sources' target weights, in random order."""
    return mix_to_target(read_table(spark, base_dir, "documents"))
