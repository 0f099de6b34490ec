"""Reports for account managers: which prices applied, and what drove customers to downgrade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.operators.overlap import overlap_join
from meterworks.operators.timeline import running_total
from meterworks.plans.accounts import ACCOUNT_HISTORY_SQL, account_history
from meterworks.plans.billing import price_intervals
from meterworks.plans.ingest import clean_events, with_clean
from meterworks.plans.payloads import _PAYLOAD_SQL, parsed_payloads
from meterworks.sources.sinks import materialise

# From low to high; other plans have no rank.
PLAN_RANKS = ["free", "starter", "team", "business", "enterprise"]


def account_rate_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which unit price applied to each account and meter, and from when to when.

    Every account version is paired with the prices of its plan and currency
    that were in force at some instant of it.
    """
    versions = account_history(spark, base_dir).select(
        "account_id", "version", "plan", "currency", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to")
    )
    prices = price_intervals(spark, base_dir)
    rows = overlap_join(versions, prices, ["plan", "currency"], ("_from", "_to"), ("effective_from", "valid_to"))
    return rows.select(
        "account_id", "version", "price_id", "meter", "plan", "currency",
        F.greatest("_from", "effective_from").alias("valid_from"), F.least("_to", "valid_to").alias("valid_to"), "unit_price",
    )


ACCOUNT_RATE_SHEET_SQL = f"""
WITH h AS ({ACCOUNT_HISTORY_SQL}), p AS (
  SELECT *, lead(effective_from) OVER (PARTITION BY meter, plan, currency ORDER BY effective_from) AS ends
  FROM (SELECT * FROM price_book QUALIFY row_number() OVER (PARTITION BY meter, plan, currency, effective_from ORDER BY price_id DESC) = 1)
)
SELECT h.account_id, h.version, p.price_id, p.meter, p.plan, p.currency, greatest(h.valid_from, p.effective_from) AS valid_from,
  nullif(least(coalesce(h.valid_to, TIMESTAMPTZ '9999-01-01 00:00:00+00'), coalesce(p.ends, TIMESTAMPTZ '9999-01-01 00:00:00+00')),
         TIMESTAMPTZ '9999-01-01 00:00:00+00') AS valid_to, p.unit_price
FROM h JOIN p ON h.plan = p.plan AND h.currency = p.currency
 AND greatest(h.valid_from, p.effective_from) < least(coalesce(h.valid_to, TIMESTAMPTZ '9999-01-01 00:00:00+00'), coalesce(p.ends, TIMESTAMPTZ '9999-01-01 00:00:00+00'))
"""


def failure_strikes(requests: DataFrame, in_a_row: int = 3) -> DataFrame:
    """Failed requests that end a run of at least ``in_a_row`` failures of their account.

    ``requests`` has ``account_id``, ``event_id``, ``event_time`` and
    ``failed`` (0 or 1).  Between two successes the number of successes so
    far stands still, so a run is known by it, and a failure's place in its
    run by the run's first position.  Positions come from totals per time
    bucket: no task reads a whole account.
    """
    placed = materialise(
        running_total(requests, ["account_id"], "event_time", ["event_id"], "failed", "_failures", "_at", bucket_seconds=3600)
        .withColumn("_successes", F.col("_at") - F.col("_failures")),
        "requests",
    )
    starts = placed.where("failed = 0").select("account_id", "_successes", F.col("_at").alias("_start"))
    failures = placed.where("failed = 1").join(starts, ["account_id", "_successes"], "left")
    return failures.where(F.col("_at") - F.coalesce("_start", F.lit(0)) >= in_a_row).select("account_id", "event_id", "event_time")


def downgrades_after_failures(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Plan downgrades within a week after three failed requests in a row."""
    wide = clean_events(spark, base_dir, wide=True).select("event_id", "account_id", "event_time", "payload")
    requests = parsed_payloads(wide).where(F.col("status").isNotNull()).select(
        "account_id", "event_id", "event_time", (F.col("status") >= 500).cast("int").alias("failed")
    )
    rank = lambda plan: F.nullif(F.array_position(F.array(*map(F.lit, PLAN_RANKS)), plan), F.lit(0))
    before = Window.partitionBy("account_id").orderBy("version")
    downgrades = (
        account_history(spark, base_dir).withColumn("old_plan", F.lag("plan").over(before))
        .where(rank(F.col("plan")) < rank(F.col("old_plan")))
        .select("account_id", "version", F.col("valid_from").alias("downgraded_at"), "old_plan", F.col("plan").alias("new_plan"))
    )
    week = F.expr(f"INTERVAL {int(days)} DAYS")
    reached = F.explode(F.sequence(F.to_date(F.col("downgraded_at") - week), F.to_date("downgraded_at")))
    strikes = failure_strikes(requests).withColumn("_day", F.to_date("event_time"))
    hits = downgrades.withColumn("_day", reached).join(strikes, ["account_id", "_day"]).where(
        (F.col("event_time") >= F.col("downgraded_at") - week) & (F.col("event_time") < F.col("downgraded_at"))
    )
    return hits.groupBy("account_id", "version", "downgraded_at", "old_plan", "new_plan").agg(
        F.count(F.lit(1)).alias("strikes"), F.max(F.struct("event_time", "event_id")).getField("event_id").alias("last_strike_id")
    )


_RANK_SQL = "nullif(coalesce(list_position(['free', 'starter', 'team', 'business', 'enterprise'], {}), 0), 0)"
DOWNGRADES_AFTER_FAILURES_SQL = with_clean(_PAYLOAD_SQL + f"""
, r AS (
  SELECT c.account_id, c.event_id, c.event_time, pf.status >= 500 AS failed
  FROM pf JOIN clean c USING (event_id) WHERE pf.status IS NOT NULL
), s AS (
  SELECT *, failed AND lag(failed, 1, false) OVER w AND lag(failed, 2, false) OVER w AS strike
  FROM r WINDOW w AS (PARTITION BY account_id ORDER BY event_time, event_id)
), h AS ({ACCOUNT_HISTORY_SQL}), d AS (
  SELECT *, lag(plan) OVER (PARTITION BY account_id ORDER BY version) AS old_plan FROM h
)
SELECT d.account_id, d.version, d.valid_from, d.old_plan, d.plan, count(*), arg_max(s.event_id, (s.event_time, s.event_id))
FROM d JOIN s ON d.account_id = s.account_id AND s.strike AND s.event_time >= d.valid_from - INTERVAL 7 DAY AND s.event_time < d.valid_from
WHERE {_RANK_SQL.format("d.plan")} < {_RANK_SQL.format("d.old_plan")}
GROUP BY ALL
""")
