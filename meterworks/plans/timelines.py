"""Per-account timelines of clean events: running totals, gaps, bursts.

These are ordered computations per account.  They use the bucketed
operators of ``operators.timeline`` so the hot account is spread over many
tasks instead of landing in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.operators.timeline import band_counts, neighbours, running_total
from meterworks.plans.ingest import clean_events, with_clean

QTY = "decimal(38,6)"


def running_usage_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running quantity per account and meter in (event_time, event_id) order."""
    ev = clean_events(spark, base_dir).select("event_id", "account_id", "meter", "event_time", "quantity")
    out = running_total(
        ev, ["account_id", "meter"], "event_time", ["event_id"], "quantity",
        total_name="running_quantity", seq_name="seq_no", result_type=QTY,
    )
    return out.select("event_id", "account_id", "meter", "event_time", "seq_no", "running_quantity")


RUNNING_USAGE_PER_ACCOUNT_SQL = with_clean("""
SELECT event_id, account_id, meter, event_time,
  row_number() OVER w AS seq_no,
  CAST(sum(quantity) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS running_quantity
FROM clean
WINDOW w AS (PARTITION BY account_id, meter ORDER BY event_time, event_id)
""")


def event_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous and next event of the same account, and the gap to the previous."""
    ev = clean_events(spark, base_dir).select("event_id", "account_id", "event_time")
    out = neighbours(ev, ["account_id"], "event_time", "event_id")
    gap = (F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / F.lit(1e6)
    return out.select(
        "event_id", "account_id", "event_time", "prev_event_id", "next_event_id",
        gap.cast("double").alias("gap_before_seconds"),
    )


EVENT_GAPS_SQL = with_clean("""
SELECT event_id, account_id, event_time,
  lag(event_id) OVER w AS prev_event_id, lead(event_id) OVER w AS next_event_id,
  (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS gap_before_seconds
FROM clean
WINDOW w AS (PARTITION BY account_id ORDER BY event_time, event_id)
""")


def nearby_events(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """Per clean event, other events of its account within +-``seconds``."""
    ev = clean_events(spark, base_dir).select("event_id", "account_id", "event_time")
    out = band_counts(ev, ["account_id"], "event_time", "event_id", seconds, out_col="_in_band")
    return out.select(
        "event_id", "account_id", "event_time", (F.col("_in_band") - 1).alias("neighbours")
    )


NEARBY_EVENTS_SQL = with_clean("""
SELECT a.event_id, a.account_id, a.event_time, count(b.event_id) AS neighbours
FROM clean a LEFT JOIN clean b
  ON a.account_id = b.account_id AND a.event_id <> b.event_id
 AND b.event_time BETWEEN a.event_time - INTERVAL 60 SECOND AND a.event_time + INTERVAL 60 SECOND
GROUP BY a.event_id, a.account_id, a.event_time
""")


def moving_avg_daily_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily quantity per meter, empty days as zero."""
    ev = clean_events(spark, base_dir)
    daily = ev.groupBy("meter", "event_date").agg(F.sum("quantity").cast(QTY).alias("_q"))
    # Calendar per meter from its first to last day: one row per meter-day,
    # derived by Spark from the daily totals (a few thousand rows at most).
    days = daily.groupBy("meter").agg(F.min("event_date").alias("_lo"), F.max("event_date").alias("_hi"))
    calendar = days.select("meter", F.explode(F.sequence("_lo", "_hi")).alias("event_date"))
    filled = calendar.join(daily, ["meter", "event_date"], "left").select(
        "meter", "event_date",
        F.coalesce("_q", F.lit(0).cast(QTY)).alias("quantity"),
        F.col("_q").isNotNull().cast("int").alias("_has"),
    )
    w = Window.partitionBy("meter").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0)
    return filled.select(
        "meter", "event_date", "quantity",
        (F.sum("quantity").over(w).cast("double") / F.lit(7.0)).alias("avg_7d"),
        F.sum("_has").over(w).cast("int").alias("days_with_usage"),
    )


MOVING_AVG_DAILY_USAGE_SQL = with_clean("""
, d AS (SELECT meter, event_date, CAST(sum(quantity) AS DECIMAL(38,6)) AS q FROM clean GROUP BY ALL),
cal AS (SELECT meter, CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date
        FROM d GROUP BY meter),
f AS (SELECT cal.meter, cal.event_date, CAST(coalesce(q, 0) AS DECIMAL(38,6)) AS quantity,
             CASE WHEN q IS NULL THEN 0 ELSE 1 END AS has
      FROM cal LEFT JOIN d USING (meter, event_date))
SELECT meter, event_date, quantity,
  CAST(sum(quantity) OVER w AS DOUBLE) / 7.0 AS avg_7d,
  CAST(sum(has) OVER w AS INTEGER) AS days_with_usage
FROM f
WINDOW w AS (PARTITION BY meter ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
""")
