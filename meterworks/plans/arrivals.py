"""Arrival-order reports and incremental maintenance of the daily report.

The feed's arrival order is ``ingested_at``.  Running values over the whole
feed in that order (a high-water mark of event time) are computed per
arrival-time bucket plus a prefix over the bucket summaries, so no single
task holds the feed; the summary has one row per bucket of the span.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.operators.dedup import first_per_key
from meterworks.operators.timeline import time_bucket
from meterworks.plans.ingest import FIRST_ORDER_SQL, WIDE_COLUMNS, classify, delivery_order, first_deliveries
from meterworks.plans.usage import QTY, customer_daily, with_month_to_date
from meterworks.session import new_work_path
from meterworks.sources.sinks import read_latest, write_changes
from meterworks.sources.tables import read_table, table_exists

REPORT_KEYS = ["account_id", "meter", "event_date"]


def with_high_mark(raw: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Add ``high_mark``: the largest event_time among rows that arrived strictly earlier."""
    b = raw.withColumn("_bkt", time_bucket("ingested_at", bucket_seconds)).withColumn(
        "_ing_us", F.unix_micros("ingested_at")
    )
    per_bucket = b.groupBy("_bkt").agg(F.max("event_time").alias("_bmax"))
    # One row per arrival bucket of the feed's span: small enough for a
    # single ordered window.
    earlier = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bkt", F.max("_bmax").over(earlier).alias("_before"))
    inside = Window.partitionBy("_bkt").orderBy("_ing_us").rangeBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_within", F.max("event_time").over(inside))
    return (
        b.join(prefix, "_bkt")
        .withColumn("high_mark", F.greatest("_before", "_within"))
        .drop("_bkt", "_ing_us", "_before", "_within")
    )


def stream_late_arrivals(spark: SparkSession, base_dir: str, hours: int = 1) -> DataFrame:
    """First deliveries whose event time lags the arrival high-water mark by over ``hours``."""
    raw = read_table(spark, base_dir, "meter_events").drop(*WIDE_COLUMNS)
    marked = first_per_key(with_high_mark(raw), ["event_id"], delivery_order(raw.columns))
    lag_us = F.unix_micros("high_mark") - F.unix_micros("event_time")
    return (
        marked.where(F.col("event_time").isNotNull() & (lag_us > hours * 3600 * 1_000_000))
        .select(
            "event_id", "account_id", "event_time", "ingested_at", "high_mark",
            (lag_us / F.lit(1e6)).alias("lateness_seconds"),
        )
    )


STREAM_LATE_ARRIVALS_SQL = f"""
WITH m AS (
  SELECT *, max(event_time) OVER (ORDER BY ingested_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS high_mark
  FROM meter_events
), f AS (
  SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {FIRST_ORDER_SQL}) = 1
)
SELECT event_id, account_id, event_time, ingested_at, high_mark,
       (epoch_us(high_mark) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM f WHERE event_time IS NOT NULL AND epoch_us(high_mark) - epoch_us(event_time) > 3600000000
"""


class DailyUsageState:
    """Folders of an incrementally maintained daily usage report.

    * ``firsts``: the first deliveries each run found, valid or not;
    * ``report``: the report rows each run set, the latest of a key counts;
    * ``progress``: one row per finished run with its ``ingested_at`` bound.
    """

    def __init__(self, root: str):
        self.root = root
        self.firsts = os.path.join(root, "firsts")
        self.report = os.path.join(root, "report")
        self.progress = os.path.join(root, "progress")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if table_exists(spark, path) else None


def last_boundary(spark: SparkSession, state: DailyUsageState):
    """(run number, boundary) of the last finished run, or (-1, None)."""
    prog = _read_or_none(spark, state.progress)
    if prog is None:
        return -1, None
    row = prog.agg(F.max_by(F.struct("run", "boundary"), F.col("run")).alias("r")).first()["r"]
    return (row["run"], row["boundary"]) if row else (-1, None)


def update_daily_usage(spark: SparkSession, base_dir: str, state: DailyUsageState, upto) -> None:
    """Process rows ingested after the last run's bound, up to ``upto`` inclusive.

    New rows are collapsed to first deliveries; ids already seen in earlier
    runs are later deliveries and are ignored.  The new rows' daily totals
    are added to the stored report of every (account, meter, month) they
    touch.  Until the progress row is written a rerun redoes the same run,
    starts from the report before it and overwrites its own outputs, so
    nothing is counted twice.
    """
    run, lo = last_boundary(spark, state)
    run += 1
    raw = read_table(spark, base_dir, "meter_events").drop(*WIDE_COLUMNS).where(
        F.col("ingested_at") <= F.lit(upto)
    )
    if lo is not None:
        raw = raw.where(F.col("ingested_at") > F.lit(lo))
    firsts = first_deliveries(raw)
    seen = _read_or_none(spark, state.firsts)
    if seen is not None:
        firsts = firsts.join(seen.where(F.col("batch_id") < run).select("event_id"), "event_id", "left_anti")
    found = classify(firsts, read_table(spark, base_dir, "accounts")).select(
        "event_id", "account_id", "meter", "quantity", "event_date", "reason"
    )
    write_changes(found, state.firsts, run)
    valid = spark.read.parquet(state.firsts).where((F.col("batch_id") == run) & F.col("reason").isNull())
    days = customer_daily(valid)
    if table_exists(spark, state.report):
        month = F.trunc("event_date", "month").alias("month")
        touched = days.select("account_id", "meter", month).distinct()
        # Months before the first one touched aren't read.
        since = valid.agg(F.trunc(F.min("event_date"), "month")).first()[0]
        old = read_latest(spark, state.report, REPORT_KEYS, before=run).where(F.col("event_date") >= F.lit(since).cast("date"))
        same_month = old.withColumn("month", month).join(touched, ["account_id", "meter", "month"], "left_semi")
        days = (
            days.unionByName(same_month.select(*days.columns)).groupBy(*REPORT_KEYS)
            .agg(F.sum("events").alias("events"), F.sum("quantity").cast(QTY).alias("quantity"))
        )
    write_changes(with_month_to_date(days), state.report, run)
    # One small file per finished run.
    spark.createDataFrame([(run, upto)], "run int, boundary timestamp").coalesce(1).write.mode(
        "append"
    ).parquet(state.progress)


def read_daily_usage(spark: SparkSession, state: DailyUsageState) -> DataFrame:
    """The report as of the last finished run."""
    run, _ = last_boundary(spark, state)
    return read_latest(spark, state.report, REPORT_KEYS, before=run + 1)


def incremental_daily_usage(spark: SparkSession, base_dir: str, runs: int = 4) -> DataFrame:
    """Build the daily report by catching up on the feed in ``runs`` runs.

    Run bounds are arrival-time quantiles of the feed, so each run takes a
    similar share of rows; the last bound is the latest arrival.  The
    result equals the daily usage report computed over the whole table.
    """
    state = DailyUsageState(new_work_path(spark, "daily_usage"))
    raw = read_table(spark, base_dir, "meter_events")
    fractions = [i / runs for i in range(1, runs)]
    cuts = raw.select(
        F.percentile_approx(F.unix_micros("ingested_at"), fractions, 1000).alias("q"),
        F.max("ingested_at").alias("hi"),
    ).first()
    bounds = sorted({int(x) for x in (cuts["q"] or [])})
    import datetime as _dt

    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    for us in bounds:
        update_daily_usage(spark, base_dir, state, epoch + _dt.timedelta(microseconds=us))
    if cuts["hi"] is not None:
        update_daily_usage(spark, base_dir, state, cuts["hi"])
    if not table_exists(spark, state.report):
        return spark.createDataFrame(
            [], "account_id bigint, meter string, event_date date, events bigint, quantity decimal(38,6), mtd_quantity decimal(38,6)"
        )
    return read_daily_usage(spark, state)
