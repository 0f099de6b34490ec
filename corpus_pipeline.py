"""From raw documents to training sequences, stage by stage.

Each stage takes what the one before kept.  All but the last return the
columns of ``documents``; the last returns the pieces of the packed
sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.line_dedup import remove_repeated_lines
from meterworks.llm.mixing import mix_to_target
from meterworks.llm.packing import pack_documents
from meterworks.llm.simhash_dedup import drop_near_copies
from meterworks.llm.toxicity import fit_from_tables
from meterworks.sources.sinks import materialise
from meterworks.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more."""
    model = fit_from_tables(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score_column(F.col("text")) < 0.7)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take runs of lines that came before out of the texts; all rows stay."""
    found = remove_repeated_lines(docs)
    length = F.when(F.col("removed").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return found.withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in two bits at most."""
    return drop_near_copies(docs, shingle=3, distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to their sources' target weights, in random order."""
    return mix_to_target(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts' tokens into sequences of at most 1,024."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's rows are stored before the next reads them."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
