"""Structured Streaming building blocks shared by the streaming jobs.

The usage feed is processed in two checkpointed stages:

1. ``first_delivery_stage`` reads ``meter_events`` as a stream in arrival
   order and keeps, per ``event_id``, its earliest delivery.  A streaming
   aggregation keyed by ``event_id`` holds the earliest row in the state
   store; per micro-batch only ids first seen in that batch are written, to
   ``<sink>/batch_id=<n>``.  A batch that is replayed after a failure
   writes its folder again, whole, so no id is repeated or lost; downstream
   jobs start only after this stage has committed.
2. Downstream jobs read that sink as a file stream, drop invalid events by
   the ingestion rules (stream-static join against the account keys), and
   aggregate or enrich.

Every job is a function of (spark, input folder, work folder); its
checkpoints live under the work folder, which must be stable across
restarts of the same job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.text import norm_lower
from meterworks.plans.ingest import KNOWN_METERS, delivery_rank_struct
from meterworks.sources.sinks import read_latest
from meterworks.sources.tables import read_table, stream_table, table_exists

# The stream jobs use only narrow columns; attrs, tags and payload are never
# read, kept in state or shuffled.
FIRST_COLUMNS = [
    "event_id", "account_id", "meter", "quantity", "event_time", "ingested_at", "region", "source",
]
FIRST_SCHEMA = (
    "event_id bigint, account_id bigint, meter string, quantity decimal(18,6), "
    "event_time timestamp, ingested_at timestamp, region string, source string, batch_id bigint"
)


def run_available(query_writer, name: str) -> None:
    """Start a stream that processes everything available, then stops."""
    q = query_writer.trigger(availableNow=True).queryName(name).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def first_delivery_stage(spark: SparkSession, base_dir: str, work_dir: str, max_files: int = 100) -> str:
    """Run stage 1 until the input is consumed; return the sink folder."""
    sink = os.path.join(work_dir, "first_deliveries")
    raw = stream_table(spark, base_dir, "meter_events", max_files_per_trigger=max_files).select(*FIRST_COLUMNS)
    # current_timestamp() is the micro-batch time, fixed per batch and kept
    # in the offset log, so a replayed batch sees the same value.
    firsts = (
        raw.withColumn("_bt", F.current_timestamp())
        .groupBy("event_id")
        .agg(
            F.min(delivery_rank_struct(*[c for c in FIRST_COLUMNS if c not in ("event_id", "ingested_at")])).alias("_first"),
            F.min("_bt").alias("_first_bt"),
            F.max("_bt").alias("_last_bt"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(sink, f"batch_id={batch_id}")
        new = batch.where(F.col("_first_bt") == F.col("_last_bt")).select(
            "event_id", *[F.col(f"_first.{c}").alias(c) for c in FIRST_COLUMNS if c != "event_id"]
        )
        new.select(*FIRST_COLUMNS).write.mode("overwrite").parquet(target)

    writer = (
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(work_dir, "chk_first_deliveries"))
        .foreachBatch(write_batch)
    )
    run_available(writer, "first_deliveries")
    if not table_exists(spark, sink):
        spark.createDataFrame([], FIRST_SCHEMA).write.mode("overwrite").parquet(os.path.join(sink, "batch_id=-1"))
    return sink


def stream_first_deliveries(spark: SparkSession, sink: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FIRST_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(sink)


def valid_stream(spark: SparkSession, base_dir: str, firsts: DataFrame) -> DataFrame:
    """Apply the ingestion rules to a stream of first deliveries."""
    keys = read_table(spark, base_dir, "accounts").select(F.col("account_id").alias("_known")).distinct()
    meter = norm_lower("meter")
    return (
        firsts.join(keys, firsts["account_id"] == keys["_known"])
        .where(meter.isin(*KNOWN_METERS) & F.col("quantity").isNotNull() & F.col("event_time").isNotNull())
        .withColumn("meter", meter)
        .withColumn("region", norm_lower("region"))
        .withColumn("event_date", F.to_date("event_time"))
        .drop("_known")
    )


# State tables are stored whole every so many batches, so a batch reads only
# what changed since then.
WHOLE_EVERY = 50


def state_before(spark: SparkSession, path: str, keys: list[str], batch_id: int) -> DataFrame:
    """The state table at ``path`` as it was before ``batch_id``, also when that batch is replayed."""
    since = (batch_id - 1) // WHOLE_EVERY * WHOLE_EVERY
    return read_latest(spark, path, keys, since, batch_id)


def stores_whole_state(batch_id: int) -> bool:
    return batch_id % WHOLE_EVERY == 0
