"""Removal of repeated runs of lines, found with a suffix array over line ids.

Every document is a sequence of line ids.  Prefix doubling ranks all
suffixes by their first 1, 2, 4, ... lines: the rank for twice the length is
that of the pair of ranks at its two halves.  Suffixes that agree in their
first n lines form one interval of the suffix array; its members are the
copies of one run, and all but the first are removed.  Lines that occur once
can't lie in a repeated run, so they are left out from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.llm.tokens import TEXTS_PER_BATCH
from meterworks.session import session_settings
from meterworks.sources.sinks import materialise
from meterworks.sources.tables import read_table

PLACE = ["doc_id", "text_key", "line"]
# Size of the filter over changed texts: at most 2 ** 18 numbers of 64 bits, whatever the number of texts.
FILTER_BITS = 24


def line_rows(min_words: int):
    """One row a line: its id, and the runs from it that are to be compared.

    These have ``span`` to ``longest`` lines (0: too few words follow).  The
    shortest holds ``min_words`` words; longer ones end on lines from which,
    looking back, no later start holds as many.  So every run of
    ``min_words`` words is covered by compared runs within it, and a text has
    at most two of them a line.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, numbers, spans, longest, ids = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                lines = text.split("\n")
                words = np.concatenate([[0], np.cumsum([len(line.split()) for line in lines])])
                number = np.arange(len(lines))
                end = np.searchsorted(words, words[:-1] + min_words)
                last = np.maximum(end, np.append(end[1:], len(words)) - 1)
                counts.append(len(lines))
                numbers.append(number)
                spans.append(np.where(end <= len(lines), end - number, 0))
                longest.append(np.where(end <= len(lines), last - number, 0))
                ids += [xxhash.xxh3_128_digest(line.encode()) for line in lines]
            if counts:
                text_rows = pa.array(np.repeat(np.arange(len(counts)), counts))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(text_rows), batch.column("text_key").take(text_rows),
                        pa.array(np.concatenate(numbers), pa.int32()), pa.array(np.concatenate(spans), pa.int32()),
                        pa.array(np.concatenate(longest), pa.int32()), pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "text_key", "line", "span", "longest", "id"],
                )

    return split


def ranked(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Replace ``keys`` by ``rank``, a number in their order; rows whose keys occur once are dropped."""
    order = materialise(
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy(*keys)
        .select(*keys, F.monotonically_increasing_id().alias("_rank")),
        f"{name}-order",
    )
    return materialise(rows.join(order, keys).drop(*keys).withColumnRenamed("_rank", "rank"), name)


def with_rank_at(rows: DataFrame, distance: Column, level: DataFrame) -> DataFrame:
    """Add ``last``, the rank in ``level`` of the suffix ``distance`` lines further on in the same text."""
    ends = level.select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), F.col("line").alias("_line"), F.col("rank").alias("last")
    )
    there = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    return rows.join(ends, there & (F.col("line") + distance == F.col("_line"))).drop("_doc", "_key", "_line")


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines of at least ``min_words`` words that came before.

    Returns (``doc_id``, ``text_key``, ``line``, ``span``) of short runs that
    together cover each such run whole: one starts at ``line`` and has
    ``span`` lines.  They overlap where a longer run repeats.  The first copy
    is that of the smallest ``doc_id``, then the first in its text.
    """
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    lines = texts.mapInArrow(line_rows(min_words), "doc_id long, text_key long, line int, span int, longest int, id binary")
    # Rows equal in doc_id and text are one document, not copies of each other.
    with session_settings(docs.sparkSession, spark_sql_execution_arrow_maxRecordsPerBatch=TEXTS_PER_BATCH):
        lines = materialise(lines, "lines")
    level = ranked(lines.distinct(), ["id"], "suffixes-1")
    found, width = [], 1
    while True:
        # Two prefixes of this width cover any run of width to 2 * width - 1 lines.
        spans = F.sequence(F.greatest("span", F.lit(width)), F.least("longest", F.lit(2 * width - 1)))
        runs = level.where((F.col("span") < 2 * width) & (F.col("longest") >= width)).withColumn("span", F.explode(spans)).drop("longest")
        runs = runs.withColumn("last", F.col("rank")) if width == 1 else materialise(with_rank_at(runs, F.col("span") - width, level), "runs")
        interval = ["span", "rank", "last"]
        firsts = materialise(
            runs.groupBy(*interval).agg(F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"),
            "intervals",
        )
        found.append(runs.join(firsts, interval).where(F.struct(*PLACE) != F.col("first")).select(*PLACE, "span"))
        if level.where(F.col("longest") >= 2 * width).isEmpty():
            return reduce(DataFrame.unionByName, found)
        level = ranked(with_rank_at(level, F.lit(width), level), ["rank", "last"], f"suffixes-{2 * width}")
        width *= 2


def mark_listed(rows: DataFrame, key: str, listed: DataFrame, listed_key: str) -> DataFrame:
    """Add ``_listed``: false only for rows whose ``key`` surely isn't in the table ``listed``.

    A bitmap over hashes answers, without a shuffle.  The more keys there
    are, the more rows it takes for listed ones.
    """
    slot = lambda name: F.shiftrightunsigned(F.xxhash64(name), 64 - FILTER_BITS)
    word, bit = lambda name: F.shiftright(slot(name), 6), lambda name: (slot(name) % 64).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit(listed_key))
    words = listed.groupBy(word(listed_key).alias("_word")).agg(F.bit_or(one).alias("_bits"))
    found = F.coalesce(F.getbit("_bits", bit(key)) == 1, F.lit(False))
    return rows.join(F.broadcast(words), word(key) == F.col("_word"), "left").withColumn("_listed", found).drop("_word", "_bits")


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete every run of whole lines that came before and holds ``min_words`` words or more.

    Keeps all rows and columns of ``docs`` and adds ``removed``, the runs
    taken out of ``text`` as (``start``, ``end``) line numbers from 0, end
    exclusive; null where nothing was.  A column of that name is replaced.
    A text that is all copies becomes empty; a null text stays null.  Of a
    run that repeats itself at once, the lines before its first repetition
    stay.
    """
    text_rows = Window.partitionBy("doc_id", "text_key").orderBy("line", "end")
    runs = repeated_runs(docs, min_words).withColumn("end", F.col("line") + F.col("span"))
    reach = F.max("end").over(text_rows.rowsBetween(Window.unboundedPreceding, -1))
    apart = runs.withColumn("apart", F.coalesce(F.col("line") > reach, F.lit(True)).cast("int"))
    merged = (
        apart.withColumn("part", F.sum("apart").over(text_rows.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_key", "part").agg(F.min("line").alias("start"), F.max("end").alias("end"))
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_removed"))
    )
    removed = materialise(merged, "removed")
    kept = F.filter(
        F.split("text", "\n"), lambda line, n: ~F.exists("_removed", lambda r: (n >= r["start"]) & (n < r["end"]))
    )
    columns = [c for c in docs.columns if c != "removed"]
    # Most texts stay as they are; only those that may change are shuffled to meet their runs.
    rows = mark_listed(docs.withColumn("_text_key", F.xxhash64("text")), "_text_key", removed, "_key")
    same_text = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_key") == F.col("_key"))
    changed = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
    met = rows.where("_listed").join(removed, same_text, "left").select(
        *[changed if c == "text" else c for c in columns], F.col("_removed").alias("removed")
    )
    return rows.where("NOT _listed").select(*columns).unionByName(met, allowMissingColumns=True)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the runs of lines, of 50 words or more, that earlier text holds."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents"))
