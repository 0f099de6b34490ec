"""Exact duplicates by a stateful stream.

The stream keeps, per text digest and without expiry, the document that
stays, where its content lies and how often the text came.  The state is on
disk (RocksDB) and survives restarts, so new files cost only their own rows.
Equal digests are only a hint: the texts behind them are compared byte by
byte, and would be told apart if they differed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.line_dedup import mark_listed
from meterworks.session import new_work_path, session_settings
from meterworks.sources.sinks import materialise
from meterworks.sources.tables import read_table, stream_table
from meterworks.streaming.pipeline import run_available

# State on disk.  Commits store changes only, and no disk space is set aside in
# advance: every partition has a store of its own, and most are small.
STATE_SETTINGS = {
    "spark_sql_streaming_stateStore_providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark_sql_streaming_stateStore_rocksdb_changelogCheckpointing_enabled": "true",
    "spark_sql_streaming_stateStore_rocksdb_allowFAllocate": "false",
}


def digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256")


def row_place() -> Column:
    """Where a row's content lies: its file and its number there."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def update_digest_index(arriving: DataFrame, work_dir: str) -> DataFrame:
    """Run the stream ``arriving`` (``doc_id``, ``text``) over all files not yet seen.

    ``work_dir`` holds the stream's state and output; given again, the stream
    goes on where it stopped.  Returns the index: ``text_sha256``, ``keep``
    (``doc_id`` and ``place`` of the row with the largest ``doc_id``) and
    ``group_size``.
    """
    spark, index = arriving.sparkSession, os.path.join(work_dir, "index")
    state = (
        arriving.select(digest(), F.struct("doc_id", row_place().alias("place")).alias("row"))
        .groupBy("text_sha256").agg(F.max("row").alias("keep"), F.count(F.lit(1)).alias("group_size"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(index, f"batch_id={batch_id}"))

    with session_settings(spark, **STATE_SETTINGS):
        run_available(
            state.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", os.path.join(work_dir, "state")),
            "digest_index",
        )
    # Later batches repeat the digests they changed, with values that only grow.
    stored = spark.read.schema(state.schema).parquet(index)
    return materialise(
        stored.groupBy("text_sha256").agg(F.max("keep").alias("keep"), F.max("group_size").alias("group_size")), "digests"
    )


def exact_groups(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Tell for every row of the table ``docs`` which row of its group stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Null texts count as empty.  Of equal texts the row with
    the largest ``doc_id`` stays, exactly one even if ids repeat or are null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", digest(), row_place().alias("place"), text.alias("text"))
    # Only digests that came again can stand for several texts.  A filter of bounded
    # size keeps nearly all other texts out of the shuffle.
    hits = mark_listed(rows, "text_sha256", index.where("group_size > 1"), "text_sha256").where("_listed")
    # Smallest and largest text differ only where a digest stands for several texts.
    bytes_differ = materialise(
        hits.groupBy("text_sha256").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a != b").select("text_sha256"),
        "collisions",
    )
    agreed = rows.drop("text").join(index, "text_sha256").join(bytes_differ, "text_sha256", "left_anti")
    apart = rows.join(bytes_differ, "text_sha256")
    own = apart.groupBy("text_sha256", "text").agg(F.max(F.struct("doc_id", "place")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return agreed.unionByName(apart.join(own, ["text_sha256", "text"]).drop("text")).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("keep.place")).alias("kept"), "text_sha256",
    )


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the row that stays of those with the same text."""
    index = update_digest_index(stream_table(spark, base_dir, "documents"), new_work_path(spark, "exact-dedup"))
    return exact_groups(read_table(spark, base_dir, "documents"), index)
