"""Streams that watch accounts: usage right after a change, and usage that stops.

Like the other streaming jobs, each ``*_job`` consumes what has arrived and
resumes from its checkpoints when it runs again with the same ``work_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.timeline import neighbours
from meterworks.plans.accounts import CHANGE_ORDER_SQL
from meterworks.plans.ingest import with_clean
from meterworks.session import new_work_path
from meterworks.sources.sinks import write_changes
from meterworks.sources.tables import stream_table, table_exists
from meterworks.streaming.pipeline import (
    first_delivery_stage,
    run_available,
    state_before,
    stores_whole_state,
    stream_first_deliveries,
    valid_stream,
)

CHANGE_COLUMNS = ["change_id", "account_id", "op", "changed_at"]
CHANGE_SCHEMA = "change_id bigint, account_id bigint, op string, changed_at timestamp, batch_id bigint"


# -- usage after account changes ----------------------------------------------

def first_change_stage(spark: SparkSession, base_dir: str, work_dir: str, max_files: int = 100) -> str:
    """Pass each change on once, as its earliest received row; return the sink folder."""
    sink = os.path.join(work_dir, "first_changes")
    row = F.struct("received_at", "account_id", "op", "changed_at")
    # A change seen in an earlier batch has two batch times.
    firsts = (
        stream_table(spark, base_dir, "account_changes", max_files_per_trigger=max_files)
        .withColumn("_bt", F.current_timestamp()).groupBy("change_id")
        .agg(F.min(row).alias("_first"), F.min("_bt").alias("_first_bt"), F.max("_bt").alias("_last_bt"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_bt") == F.col("_last_bt"))
        write_changes(new.select("change_id", "_first.account_id", "_first.op", "_first.changed_at"), sink, batch_id)

    run_available(
        firsts.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(work_dir, "chk_first_changes")),
        "first_changes",
    )
    return sink


def hour_of(time: str) -> Column:
    return F.floor(F.unix_micros(time) / 3_600_000_000).cast("bigint")


def usage_after_changes_job(spark: SparkSession, base_dir: str, work_dir: str, keep: str | None = None) -> str:
    """Pair every change with its account's usage in the hour after it; return the sink table.

    Both sides are streams and wait for each other in the join's state, so
    either may arrive first.  Rows meet by account and hour, a change in the
    two hours it reaches into: a very active account is spread over as many
    partitions as it has hours.  The state is kept for good, as partners may
    come however late, unless ``keep`` (such as ``"10 days"``) bounds how
    late they count.
    """
    events_sink = first_delivery_stage(spark, base_dir, work_dir)
    changes_sink = first_change_stage(spark, base_dir, work_dir)
    events = valid_stream(spark, base_dir, stream_first_deliveries(spark, events_sink)).select(
        "event_id", "account_id", "event_time", "meter", "quantity"
    )
    changes = spark.readStream.schema(CHANGE_SCHEMA).parquet(changes_sink).select(
        "change_id", F.col("account_id").alias("_account"), "op", "changed_at"
    )
    if keep:
        events, changes = events.withWatermark("event_time", keep), changes.withWatermark("changed_at", keep)
    events = events.withColumn("_hour", hour_of("event_time"))
    changes = changes.withColumn("_reached", F.explode(F.array(hour_of("changed_at"), hour_of("changed_at") + 1)))
    pairs = events.join(
        changes,
        (F.col("account_id") == F.col("_account")) & (F.col("_hour") == F.col("_reached"))
        & (F.col("event_time") >= F.col("changed_at")) & (F.col("event_time") < F.col("changed_at") + F.expr("INTERVAL 1 HOUR")),
    ).select("change_id", "event_id", "account_id", "op", "changed_at", "event_time", "meter", "quantity")
    out = os.path.join(work_dir, "usage_after_changes")
    # The file sink logs which files belong to a batch, so a batch that runs again adds nothing twice.
    run_available(
        pairs.writeStream.outputMode("append").format("parquet").option("path", out)
        .option("checkpointLocation", os.path.join(work_dir, "chk_usage_after_changes")),
        "usage_after_changes",
    )
    return out


def stream_usage_after_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage in the hour after each change to its account: a takeover shows as a change, then a burst."""
    return spark.read.parquet(usage_after_changes_job(spark, base_dir, new_work_path(spark, "after_changes")))


STREAM_USAGE_AFTER_CHANGES_SQL = with_clean(f"""
SELECT h.change_id, c.event_id, c.account_id, h.op, h.changed_at, c.event_time, c.meter, c.quantity
FROM clean c JOIN (
  SELECT * FROM account_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY {CHANGE_ORDER_SQL}) = 1
) h ON c.account_id = h.account_id AND c.event_time >= h.changed_at AND c.event_time < h.changed_at + INTERVAL 1 HOUR
""")


# -- silent accounts ------------------------------------------------------------

SILENCE_KEY = ["account_id", "last_ingested_at"]
SILENCE_SCHEMA = "account_id bigint, last_ingested_at timestamp, last_event_id bigint, alert_at timestamp, batch_id bigint"


def latest_arrival(spark: SparkSession, base_dir: str, work_dir: str):
    """The feed's clock: the latest ``ingested_at`` of all rows so far, valid or not; None without rows."""
    clock = os.path.join(work_dir, "clock")
    rows = stream_table(spark, base_dir, "meter_events", max_files_per_trigger=100).select("ingested_at")
    run_available(
        rows.writeStream.foreachBatch(lambda b, n: write_changes(b.agg(F.max("ingested_at").alias("ingested_at")), clock, n))
        .option("checkpointLocation", os.path.join(work_dir, "chk_clock")),
        "clock",
    )
    return spark.read.parquet(clock).agg(F.max("ingested_at")).first()[0] if table_exists(spark, clock) else None


def silent_accounts_job(spark: SparkSession, base_dir: str, work_dir: str, hours: int = 24) -> str:
    """Alert once for every time an account's usage stops arriving for ``hours``; return the alerts table.

    The state holds each account's last arrival.  A batch compares its
    arrivals with each other and with that state, split by time, so a very
    active account needs no task of its own.  When all batches are through,
    accounts whose last arrival lies ``hours`` before the feed's clock are
    silent now: they are reported without waiting for their next event.  A
    silence already reported is left out, also after a restart.
    """
    # The clock is read first: all rows up to it are then consumed before it counts.
    clock = latest_arrival(spark, base_dir, work_dir)
    sink = first_delivery_stage(spark, base_dir, work_dir)
    alerts, state = os.path.join(work_dir, "silences"), os.path.join(work_dir, "last_arrivals")
    span, arrival = F.expr(f"INTERVAL {int(hours)} HOURS"), ["account_id", "ingested_at", "event_id"]
    events = valid_stream(spark, base_dir, stream_first_deliveries(spark, sink)).select(*arrival)

    def report(silent: DataFrame, batch_id: int) -> None:
        found = silent.select(
            "account_id", F.col("ingested_at").alias("last_ingested_at"), F.col("event_id").alias("last_event_id"),
            (F.col("ingested_at") + span).alias("alert_at"),
        )
        if table_exists(spark, alerts):
            earlier = spark.read.schema(SILENCE_SCHEMA).parquet(alerts).where(F.col("batch_id") != batch_id)
            found = found.join(earlier.select(*SILENCE_KEY), SILENCE_KEY, "left_anti")
        write_changes(found, alerts, batch_id)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        known = table_exists(spark, state)
        before = state_before(spark, state, ["account_id"], batch_id).select(*arrival) if known else batch.limit(0)
        rows = batch.unionByName(before.join(batch, "account_id", "left_semi"))
        gap = F.col("next_ingested_at") >= F.col("ingested_at") + span
        report(neighbours(rows, ["account_id"], "ingested_at", "event_id", bucket_seconds=3600).where(gap), batch_id)
        kept = batch.unionByName(before) if stores_whole_state(batch_id) else rows
        last = kept.groupBy("account_id").agg(F.max(F.struct("ingested_at", "event_id")).alias("_last"))
        write_changes(last.select("account_id", "_last.ingested_at", "_last.event_id"), state, batch_id)

    run_available(
        events.writeStream.foreachBatch(apply_batch).option("checkpointLocation", os.path.join(work_dir, "chk_silences")),
        "silent_accounts",
    )
    if clock is not None and table_exists(spark, state):
        done = spark.read.parquet(state).agg(F.max("batch_id")).first()[0]
        lasts = state_before(spark, state, ["account_id"], done + 1)
        # Reports between batches have numbers of their own, below zero.
        number = spark.read.schema(SILENCE_SCHEMA).parquet(alerts).agg(F.least(F.min("batch_id"), F.lit(0))).first()[0] or 0
        report(lasts.where(F.col("ingested_at") + span <= F.lit(clock)), number - 1)
    return alerts


def read_silences(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(SILENCE_SCHEMA).parquet(table_path).drop("batch_id")


def stream_silent_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every time an account's usage stopped arriving for 24 hours, a sign of a broken integration."""
    out = silent_accounts_job(spark, base_dir, new_work_path(spark, "silences"))
    return read_silences(spark, out) if table_exists(spark, out) else spark.createDataFrame([], SILENCE_SCHEMA).drop("batch_id")


STREAM_SILENT_ACCOUNTS_SQL = with_clean("""
, arrivals AS (
  SELECT account_id, ingested_at, event_id,
         lead(ingested_at) OVER (PARTITION BY account_id ORDER BY ingested_at, event_id) AS next_at
  FROM clean
)
SELECT account_id, ingested_at AS last_ingested_at, event_id AS last_event_id, ingested_at + INTERVAL 24 HOUR AS alert_at
FROM arrivals
WHERE coalesce(next_at, (SELECT max(ingested_at) FROM meter_events)) >= ingested_at + INTERVAL 24 HOUR
""")
