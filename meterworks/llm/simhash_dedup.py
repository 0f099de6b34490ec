"""Near-duplicate texts by SimHash: fingerprints within a few bits of each other.

Equal fingerprints are collapsed first.  The distinct ones are sorted by
their number of set bits and compared tile by tile; two fingerprints within
the distance can't differ more than that in their number of set bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.tiles import label_groups, tile_links
from meterworks.llm.tokens import TEXTS_PER_BATCH
from meterworks.session import session_settings
from meterworks.sources.sinks import materialise
from meterworks.sources.tables import read_table

TILE_ROWS = 16_384


def simhash(text: bytes | None, shingle: int) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number; 0 without words.

    A to Z are lower-cased and words end at ASCII white space.  A bit is set
    if it is set in over half of the word shingles' hashes (XXH64, seed 42).
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(words) - shingle + 1)
    last = ends[-n:]
    votes = np.zeros(64, np.int64)
    for k in range(0, n, 65_536):  # in parts: a long text's bits need 64 bytes a shingle
        spans = zip(starts[k : min(n, k + 65_536)].tolist(), last[k : k + 65_536].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def near_fingerprints(distance: int):
    def compare(left, _l, right, _r, same, _group) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left, right = left.view(np.uint64), right.view(np.uint64)
        for k in range(0, len(left), 256):
            i, j = np.nonzero(np.bitwise_count(left[k : k + 256, None] ^ right[None, :]) <= distance)
            i += k
            yield (i[i < j], j[i < j]) if same else (i, j)

    return compare


def group_by_simhash(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Give every row its ``fingerprint`` and its group of near copies.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of
    the text), ``fingerprint``, and ``first_id`` and ``first_key``, those of
    the group's smallest document.  A null ``doc_id`` comes before others.
    """
    with session_settings(docs.sparkSession, spark_sql_execution_arrow_maxRecordsPerBatch=TEXTS_PER_BATCH):
        prints = materialise(
            docs.select("doc_id", F.xxhash64("text").alias("text_key"), simhash_column(F.col("text"), shingle).alias("fingerprint")),
            "fingerprints",
        )
    distinct = materialise(
        prints.groupBy(F.col("fingerprint").alias("id")).agg(F.min(F.struct("doc_id", "text_key")).alias("first")), "distinct"
    )
    rows = distinct.select(
        F.lit(0).alias("group"), F.bit_count("id").cast("double").alias("key"), "id",
        F.lit(1).cast("long").alias("weight"), F.lit(b"").alias("data"),
    )
    links = tile_links(rows, float(distance or 1), near_fingerprints(distance), TILE_ROWS)
    groups = label_groups(distinct, links)
    return prints.join(groups, F.col("fingerprint") == F.col("id")).select(
        "doc_id", "text_key", "fingerprint",
        F.col("group_first.doc_id").alias("first_id"), F.col("group_first.text_key").alias("first_key"),
    )


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep the smallest document (by ``doc_id``) of each group of near copies.

    Rows equal in ``doc_id`` and text are one document.  All texts without
    words form one group.
    """
    firsts = group_by_simhash(docs, shingle, distance).select(F.col("first_id").alias("_first_id"), F.col("first_key").alias("_first_key"))
    kept = materialise(firsts.distinct(), "kept")
    key = F.xxhash64("text")
    return (
        docs.withColumn("_key", key)
        .join(kept, F.col("doc_id").eqNullSafe(F.col("_first_id")) & (F.col("_key") == F.col("_first_key")), "left_semi")
        .dropDuplicates(["doc_id", "_key"])
        .select(*docs.columns)
    )


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and the smallest
    ``doc_id`` it reaches through fingerprints that differ in two bits at most."""
    found = group_by_simhash(read_table(spark, base_dir, "documents"), shingle=3, distance=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first_id").alias("component_id")
    )
