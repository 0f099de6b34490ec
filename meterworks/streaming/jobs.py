"""Streaming jobs over the usage feed and the account change feed.

Each ``*_job`` runs a stream (``availableNow``) over what has arrived and
leaves its result in a sink table under ``work_dir``; running it again with
the same ``work_dir`` resumes from the checkpoints.  The query functions
(spark, base_dir) run the job in a fresh work folder of the shared
checkpoint directory and return the sink table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.functions.text import norm_upper
from meterworks.plans.accounts import ACCOUNT_COLUMNS, apply_changes, snapshot_state
from meterworks.operators.timeline import running_total
from meterworks.plans.ingest import FIRST_ORDER_SQL, with_clean
from meterworks.session import new_work_path
from meterworks.sources.sinks import read_latest, write_changes
from meterworks.sources.tables import read_table, stream_table, table_exists
from meterworks.streaming.pipeline import (
    first_delivery_stage,
    run_available,
    state_before,
    stores_whole_state,
    stream_first_deliveries,
    valid_stream,
)

QTY = "decimal(38,6)"


def _work(spark: SparkSession, name: str) -> str:
    return new_work_path(spark, name)


# -- first deliveries ---------------------------------------------------------

def stream_dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event_id once, as its earliest delivery, from the feed read as a stream."""
    sink = first_delivery_stage(spark, base_dir, _work(spark, "dedup"))
    return spark.read.parquet(sink).select(
        "event_id", "account_id", "meter", "quantity", "event_time", "ingested_at"
    )


# -- windowed usage -----------------------------------------------------------

def hourly_usage_job(spark: SparkSession, base_dir: str, work_dir: str) -> str:
    """Hourly usage per account and meter; late rows update their hour."""
    sink = first_delivery_stage(spark, base_dir, work_dir)
    ev = valid_stream(spark, base_dir, stream_first_deliveries(spark, sink))
    agg = ev.groupBy(F.window("event_time", "1 hour").alias("w"), "account_id", "meter").agg(
        F.count(F.lit(1)).alias("events"), F.sum("quantity").cast(QTY).alias("quantity")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "account_id", "meter", "events", "quantity",
    )
    out = os.path.join(work_dir, "hourly_usage")
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(work_dir, "chk_hourly"))
        .foreachBatch(lambda b, n: write_changes(b, out, n))
    )
    run_available(writer, "hourly_usage")
    return out


def read_hourly_usage(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, ["window_start", "account_id", "meter"])


def stream_usage_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly usage per account and meter from the feed read as a stream."""
    return read_hourly_usage(spark, hourly_usage_job(spark, base_dir, _work(spark, "hourly")))


def stream_watermark_hourly(spark: SparkSession, base_dir: str, delay: str = "1 hour") -> DataFrame:
    """Hourly usage closed behind an event-time watermark; later rows are dropped.

    Append mode emits each hour once, after the watermark passes its end,
    and the state of closed hours is evicted, so state stays bounded.
    """
    work = _work(spark, "watermark_hourly")
    sink = first_delivery_stage(spark, base_dir, work)
    ev = valid_stream(spark, base_dir, stream_first_deliveries(spark, sink))
    agg = (
        ev.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "account_id", "meter")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("quantity").cast(QTY).alias("quantity"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "account_id", "meter", "events", "quantity")
    )
    out = os.path.join(work, "watermark_hourly")
    writer = (
        agg.writeStream.outputMode("append").format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(work, "chk_watermark_hourly"))
    )
    run_available(writer, "watermark_hourly")
    return spark.read.parquet(out)


def quarter_usage_job(spark: SparkSession, base_dir: str, work_dir: str) -> str:
    """Usage per quarter hour, meter and account; late rows update their quarter."""
    sink = first_delivery_stage(spark, base_dir, work_dir)
    ev = valid_stream(spark, base_dir, stream_first_deliveries(spark, sink))
    fine = ev.groupBy(F.window("event_time", "15 minutes").alias("w"), "meter", "account_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("quantity").cast(QTY).alias("quantity")
    ).select(F.col("w.start").alias("quarter"), "meter", "account_id", "events", "quantity")
    out = os.path.join(work_dir, "quarter_usage")
    writer = (
        fine.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(work_dir, "chk_sliding"))
        .foreachBatch(lambda b, n: write_changes(b, out, n))
    )
    run_available(writer, "sliding_usage")
    return out


def read_sliding_usage(spark: SparkSession, table_path: str) -> DataFrame:
    """Usage per meter and window of four quarters; an account counts at its first quarter in a window."""
    by_account = Window.partitionBy("meter", "account_id").orderBy("quarter")
    quarters = read_latest(spark, table_path, ["quarter", "meter", "account_id"]).withColumn("_before", F.lag("quarter").over(by_account))
    windows = quarters.withColumn("w", F.window("quarter", "1 hour", "15 minutes"))
    first = F.col("_before").isNull() | (F.col("_before") < F.col("w.start"))
    return windows.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "meter").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count_if(first).alias("accounts"),
        F.sum("quantity").cast(QTY).alias("quantity"),
    )


def stream_sliding_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage per meter in one-hour windows sliding every fifteen minutes.

    Streaming aggregations cannot count distinct values, and would keep each
    event in the state of four windows.  So the stream keeps one row per
    (quarter hour, meter, account), and the windows are formed from those
    rows in the sink table.
    """
    return read_sliding_usage(spark, quarter_usage_job(spark, base_dir, _work(spark, "sliding")))


def stream_distinct_accounts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active accounts and events per UTC day, from the stream."""
    work = _work(spark, "distinct_daily")
    sink = first_delivery_stage(spark, base_dir, work)
    ev = valid_stream(spark, base_dir, stream_first_deliveries(spark, sink))
    fine = ev.groupBy("event_date", "account_id").agg(F.count(F.lit(1)).alias("events"))
    out = os.path.join(work, "daily_accounts")
    writer = (
        fine.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(work, "chk_daily"))
        .foreachBatch(lambda b, n: write_changes(b, out, n))
    )
    run_available(writer, "distinct_daily")
    return read_latest(spark, out, ["event_date", "account_id"]).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("events").cast("bigint").alias("events")
    )


SESSION_COLUMNS = ["account_id", "session_start", "session_end", "events", "quantity"]


def sessions_job(spark: SparkSession, base_dir: str, work_dir: str, gap_seconds: int = 1800) -> str:
    """Usage sessions per account: runs of events less than ``gap_seconds`` apart.

    Spark's session windows also join events exactly one gap apart, so the
    window is a microsecond shorter and its end moved back.

    Session windows merge when a late row bridges two sessions.  Spark runs
    session-window aggregations only in append mode (behind a watermark,
    which would drop late rows) or complete mode; complete mode rewrites the
    session table each micro-batch so merged sessions replace the ones they
    absorbed.
    """
    sink = first_delivery_stage(spark, base_dir, work_dir)
    ev = valid_stream(spark, base_dir, stream_first_deliveries(spark, sink))
    agg = ev.groupBy("account_id", F.session_window("event_time", f"{gap_seconds * 1_000_000 - 1} microseconds").alias("s")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("quantity").cast(QTY).alias("quantity")
    ).select(
        "account_id", F.col("s.start").alias("session_start"), (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "events", "quantity",
    )
    out = os.path.join(work_dir, "sessions")
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(work_dir, "chk_sessions"))
        .foreachBatch(lambda b, _: b.write.mode("overwrite").parquet(out))
    )
    run_available(writer, "sessions")
    return out


def read_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*SESSION_COLUMNS)


def stream_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage sessions per account from the feed read as a stream."""
    return read_sessions(spark, sessions_job(spark, base_dir, _work(spark, "sessions")))


# -- enrichment and alerts ----------------------------------------------------

def stream_enrich_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events joined to their account (static table), appended to a sink."""
    work = _work(spark, "enrich")
    sink = first_delivery_stage(spark, base_dir, work)
    ev = valid_stream(spark, base_dir, stream_first_deliveries(spark, sink))
    accounts = read_table(spark, base_dir, "accounts").select(
        "account_id", "plan", norm_upper("country").alias("country"), "currency"
    )
    enriched = ev.join(accounts, "account_id", "left").select(
        "event_id", "account_id", "meter", "quantity", "event_time", "plan", "country", "currency"
    )
    out = os.path.join(work, "enriched")
    writer = (
        enriched.writeStream.outputMode("append").format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(work, "chk_enrich"))
    )
    run_available(writer, "enrich")
    return spark.read.parquet(out)


ALERT_SCHEMA = (
    "account_id bigint, meter string, alert_event_id bigint, alert_ingested_at timestamp, "
    "running_quantity decimal(38,6)"
)
ALERT_STATE_SCHEMA = "account_id bigint, meter string, total decimal(38,6), alerted boolean"


def quantity_alerts_job(spark: SparkSession, base_dir: str, work_dir: str, threshold: int = 100000) -> str:
    """Alert once per (account, meter) when its running quantity reaches ``threshold``.

    Per micro-batch the batch's events are ordered per (account, meter) by
    arrival (ingested_at, then event_id) with the bucketed running total, so
    the hot account is spread over many tasks, and offset by the total
    carried in the state table.  A batch stores the totals it changes beside
    the older ones, and a batch replayed after a failure starts from those
    stored before it, so no event counts twice; it rewrites the same alerts
    under ``alerts/batch_id=<n>``.
    """
    sink = first_delivery_stage(spark, base_dir, work_dir)
    ev = valid_stream(spark, base_dir, stream_first_deliveries(spark, sink)).select(
        "account_id", "meter", "event_id", "ingested_at", "quantity"
    )
    state_path = os.path.join(work_dir, "alert_state")
    alerts_dir = os.path.join(work_dir, "alerts")
    keys = ["account_id", "meter"]
    limit = F.lit(threshold).cast("decimal(38,6)")
    zero = F.lit(0).cast(QTY)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if table_exists(spark, state_path):
            current = state_before(spark, state_path, keys, batch_id)
        else:
            current = spark.createDataFrame([], ALERT_STATE_SCHEMA)
        prior = current.select(*keys, F.col("total").alias("_base"), F.col("alerted").alias("_base_alerted"))
        rows = batch.join(prior, keys, "left").where(~F.coalesce(F.col("_base_alerted"), F.lit(False)))
        run = running_total(
            rows, keys, "ingested_at", ["event_id"], "quantity", total_name="_in_batch"
        ).withColumn("_running", (F.coalesce(F.col("_base"), zero) + F.col("_in_batch")).cast(QTY))
        first_hit = (
            run.where(F.col("_running") >= limit)
            .groupBy(*keys)
            .agg(F.min(F.struct("ingested_at", "event_id", "_running")).alias("_a"))
            .select(
                *keys,
                F.col("_a.event_id").alias("alert_event_id"),
                F.col("_a.ingested_at").alias("alert_ingested_at"),
                F.col("_a._running").alias("running_quantity"),
            )
        )
        write_changes(first_hit, alerts_dir, batch_id)
        stored = spark.read.schema(ALERT_SCHEMA).parquet(os.path.join(alerts_dir, f"batch_id={batch_id}"))

        sums = batch.groupBy(*keys).agg(F.sum("quantity").alias("_b"))
        fired = stored.select(*keys, F.lit(True).alias("_fired"))
        changed = (
            sums.join(prior, keys, "left")
            .join(fired, keys, "left")
            .select(
                *keys,
                (F.coalesce(F.col("_base"), zero) + F.col("_b")).cast(QTY).alias("total"),
                (F.coalesce(F.col("_base_alerted"), F.lit(False)) | F.coalesce(F.col("_fired"), F.lit(False))).alias("alerted"),
            )
        )
        if stores_whole_state(batch_id):
            changed = changed.unionByName(current.join(sums, keys, "left_anti"))
        write_changes(changed, state_path, batch_id)

    writer = (
        ev.writeStream.option("checkpointLocation", os.path.join(work_dir, "chk_alerts"))
        .foreachBatch(apply_batch)
    )
    run_available(writer, "quantity_alerts")
    return alerts_dir


def stream_quantity_alerts(spark: SparkSession, base_dir: str, threshold: int = 100000) -> DataFrame:
    """First event at which an account's running usage of a meter reaches ``threshold``."""
    out = quantity_alerts_job(spark, base_dir, _work(spark, "alerts"), threshold)
    if not table_exists(spark, out):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA + ", batch_id bigint").parquet(out).drop("batch_id")


# -- change feed --------------------------------------------------------------

def change_feed_merge_job(spark: SparkSession, base_dir: str, work_dir: str, max_files: int = 100) -> str:
    """Apply the account change feed as a stream to an accounts table.

    The table starts as the snapshot and keeps tombstones.  Each micro-batch
    applies its changes (a max-upsert) to the accounts they name and stores
    those beside the older rows.  The upsert is idempotent and order-free,
    so a batch replayed after a failure leaves the same table, and
    redelivered changes are harmless.
    """
    table, key = os.path.join(work_dir, "accounts"), ["account_id"]
    if not table_exists(spark, os.path.join(table, "batch_id=0")):
        write_changes(snapshot_state(read_table(spark, base_dir, "accounts")), table, -1)
    changes = stream_table(spark, base_dir, "account_changes", max_files_per_trigger=max_files)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        current = state_before(spark, table, key, batch_id)
        if not stores_whole_state(batch_id):
            current = current.join(batch, key, "left_semi")
        write_changes(apply_changes(current, batch), table, batch_id)

    writer = (
        changes.writeStream.option("checkpointLocation", os.path.join(work_dir, "chk_changes"))
        .foreachBatch(apply_batch)
    )
    run_available(writer, "change_feed_merge")
    return table


def latest_accounts(spark: SparkSession, table: str) -> DataFrame:
    """The live (not deleted) accounts of the merged table."""
    return read_latest(spark, table, ["account_id"]).where(~F.col("deleted")).select(*ACCOUNT_COLUMNS)


def stream_change_feed_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts table after the change feed has been merged in as a stream."""
    table = change_feed_merge_job(spark, base_dir, _work(spark, "change_merge"))
    return latest_accounts(spark, table)


# -- reference SQL (DuckDB dialect): each stream's final result equals a batch
# query over the whole table ----------------------------------------------------

_FIRSTS_SQL = f"""
SELECT * FROM meter_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {FIRST_ORDER_SQL}) = 1
"""

STREAM_DEDUP_EVENTS_SQL = f"""
SELECT event_id, account_id, meter, quantity, event_time, ingested_at FROM ({_FIRSTS_SQL}) f
"""

STREAM_USAGE_HOURLY_SQL = with_clean("""
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       account_id, meter, count(*) AS events, CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity
FROM clean GROUP BY ALL
""")

STREAM_SLIDING_USAGE_SQL = with_clean("""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, meter, count(*) AS events,
       count(DISTINCT account_id) AS accounts, CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity
FROM (
  SELECT c.*, time_bucket(INTERVAL 15 MINUTE, event_time) - INTERVAL (k * 15) MINUTE AS window_start
  FROM clean c, range(4) r(k)
) t
GROUP BY window_start, meter
""")

STREAM_DISTINCT_ACCOUNTS_DAILY_SQL = with_clean("""
SELECT event_date, count(DISTINCT account_id) AS accounts, count(*) AS events FROM clean GROUP BY event_date
""")

STREAM_SESSIONS_SQL = with_clean("""
, g AS (
  SELECT account_id, event_time, quantity,
    CASE WHEN lag(event_time) OVER (PARTITION BY account_id ORDER BY event_time) IS NULL
           OR event_time - lag(event_time) OVER (PARTITION BY account_id ORDER BY event_time) >= INTERVAL 30 MINUTE
         THEN 1 ELSE 0 END AS new_session
  FROM clean
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY account_id ORDER BY event_time, new_session DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT account_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity
FROM s GROUP BY account_id, sid
""")

STREAM_ENRICH_EVENTS_SQL = with_clean("""
SELECT c.event_id, c.account_id, c.meter, c.quantity, c.event_time, a.plan,
       upper(trim(a.country, ' ' || chr(9) || chr(10) || chr(13))) AS country, a.currency
FROM clean c LEFT JOIN accounts a ON a.account_id = c.account_id
""")

STREAM_QUANTITY_ALERTS_SQL = with_clean("""
SELECT account_id, meter, event_id AS alert_event_id, ingested_at AS alert_ingested_at,
       CAST(running AS DECIMAL(38,6)) AS running_quantity
FROM (
  SELECT *, sum(quantity) OVER (PARTITION BY account_id, meter ORDER BY ingested_at, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM clean
) t
WHERE running >= 100000
QUALIFY row_number() OVER (PARTITION BY account_id, meter ORDER BY ingested_at, event_id) = 1
""")
