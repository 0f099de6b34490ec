"""Revenue assurance: does every usage row end where it should, and do invoices hold up?

* ``reconcile_usage_billing`` accounts for every row of the raw feed.
* ``hold_suspect_usage`` finds implausibly large quantities before they are billed.
* ``audit_invoice_sample`` picks invoice lines to check by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.quantiles import exact_medians
from meterworks.operators.sampling import systematic_draws
from meterworks.plans.billing import _PRICED_SQL, MARCH_2026, bill_usage_monthly, priced_events, within
from meterworks.plans.ingest import CLASSIFIED_EVENTS_SQL, classified_events, clean_events, with_clean
from meterworks.sources.sinks import materialise, write_table
from meterworks.sources.tables import read_table

# Makes the median distance from the median comparable to a standard deviation.
NORMAL_SPREAD = 1.4826


def audit_invoice_sample(spark: SparkSession, base_dir: str, draws: int = 100) -> DataFrame:
    """Invoice lines of the month to audit, drawn in proportion to their amount in each currency.

    ``hits`` counts a line's draws and ``chance`` tells how likely it was to
    be drawn, so that errors found can be scaled up to all invoices.
    """
    # Whole cents keep the positions exact.
    lines = bill_usage_monthly(spark, base_dir).where("amount > 0").select(
        "account_id", "meter", "currency", "amount", (F.col("amount") * 100).cast("decimal(30,0)").alias("_cents")
    )
    return systematic_draws(lines, "currency", ["account_id", "meter"], "_cents", draws).drop("_cents")


AUDIT_INVOICE_SAMPLE_SQL = with_clean(_PRICED_SQL + """
, lines AS (
  SELECT account_id, meter, currency, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS amount FROM priced
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  GROUP BY account_id, meter, plan, currency
), placed AS (
  SELECT *, CAST(amount * 100 AS HUGEINT) AS cents,
    CAST(sum(amount) OVER (PARTITION BY currency ORDER BY account_id, meter) * 100 AS HUGEINT) AS upto,
    CAST(sum(amount) OVER (PARTITION BY currency) * 100 AS HUGEINT) AS total
  FROM lines WHERE amount > 0
), points AS (
  SELECT currency, k, (2 * k - 1) * total AS at FROM (SELECT DISTINCT currency, total FROM placed), range(1, 101) r(k)
)
SELECT account_id, meter, p.currency, amount, count(*) AS hits, least(1.0, 100.0 * cents / total)::DOUBLE AS chance
FROM placed p JOIN points q ON p.currency = q.currency AND q.at > 200 * (upto - cents) AND q.at <= 200 * upto
GROUP BY account_id, meter, p.currency, amount, cents, total
""")


def reconcile_usage_billing(spark: SparkSession, base_dir: str, month: tuple[str, str] = MARCH_2026) -> DataFrame:
    """What became of every row of the usage feed, per day it came in and source.

    An outcome is ``billed``, ``unpriced``, ``outside_month``, the reason why
    ingestion rejected the event, or ``redelivery``.  Rows add up to the feed.
    """
    received = [F.to_date("ingested_at").alias("received_date"), "source"]
    accounts = read_table(spark, base_dir, "accounts").select("account_id", "plan", "currency")
    kept = priced_events(spark, base_dir, classified_events(spark, base_dir).join(accounts, "account_id", "left"))
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~within(*month), "outside_month")
        .when(F.col("price_id").isNull(), "unpriced")
        .otherwise("billed")
    )
    sums = [F.count(F.lit(1)).alias("rows"), F.count("quantity").alias("_known"), F.sum("quantity").alias("quantity")]
    kept = kept.groupBy(*received, outcome.alias("outcome")).agg(*sums)
    # Redeliveries are what the feed holds beyond the kept rows, so the feed is
    # only counted, never compared row by row.
    feed = read_table(spark, base_dir, "meter_events").groupBy(*received, F.lit("redelivery").alias("outcome")).agg(*sums)
    minus = kept.select(
        "received_date", "source", F.lit("redelivery").alias("outcome"),
        (-F.col("rows")).alias("rows"), (-F.col("_known")).alias("_known"), (-F.col("quantity")).alias("quantity"),
    )
    return (
        kept.unionByName(feed).unionByName(minus).groupBy("received_date", "source", "outcome")
        .agg(F.sum("rows").alias("rows"), F.sum("_known").alias("_known"), F.sum("quantity").alias("quantity"))
        .where("rows > 0")
        .select(
            "received_date", "source", "outcome", "rows",
            F.when(F.col("_known") > 0, F.col("quantity")).cast("decimal(38,6)").alias("quantity"),
        )
    )


RECONCILE_USAGE_BILLING_SQL = with_clean(_PRICED_SQL + f"""
, first AS ({CLASSIFIED_EVENTS_SQL}), every AS (
  SELECT f.ingested_at, f.source, f.quantity, CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN f.event_time < TIMESTAMPTZ '2026-03-01 00:00:00+00' OR f.event_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'outside_month'
    WHEN p.price_id IS NULL THEN 'unpriced' ELSE 'billed' END AS outcome
  FROM first f LEFT JOIN priced p ON f.event_id = p.event_id
  UNION ALL
  SELECT ingested_at, source, quantity, 'redelivery' FROM (
    SELECT ingested_at, source, quantity, event_id FROM meter_events
    EXCEPT ALL SELECT ingested_at, source, quantity, event_id FROM first
  )
)
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS received_date, source, outcome, count(*) AS rows,
  CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity
FROM every GROUP BY ALL
""")


def hold_suspect_usage(spark: SparkSession, base_dir: str, limit: float = 5.0) -> DataFrame:
    """Events whose quantity is implausibly large for their meter, with the amount at stake.

    The score tells how many robust standard deviations the logarithm of the
    quantity lies above the meter's median, so a meter's unit doesn't matter
    and the wrong values themselves hardly move the scale.
    """
    # Several passes read these events, so they are cleaned once.
    events = materialise(
        clean_events(spark, base_dir).where("quantity > 0").select(
            "event_id", "account_id", "meter", "event_time", "quantity", F.ln(F.col("quantity").cast("double")).alias("_x")
        ), "quantities",
    )
    # One row per known meter.
    centred = events.join(F.broadcast(exact_medians(events, ["meter"], "_x", "_m")), "meter").withColumn("_d", F.col("_x") - F.col("_m"))
    spread = exact_medians(centred.select("meter", F.abs("_d").alias("_off")), ["meter"], "_off", "_s")
    held = (
        centred.join(F.broadcast(spread.where("_s > 0")), "meter")
        .withColumn("score", F.col("_d") / (NORMAL_SPREAD * F.col("_s")))
        .where(F.col("score") > limit)
    )
    accounts = read_table(spark, base_dir, "accounts").select("account_id", "plan", "currency")
    return priced_events(spark, base_dir, held.join(accounts, "account_id", "left")).select(
        "event_id", "account_id", "meter", "event_time", "quantity", "score", "currency",
        F.col("amount").cast("decimal(37,12)").alias("amount"),
    )


def write_held_usage(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the held events for review, replacing those of an earlier run."""
    write_table(hold_suspect_usage(spark, base_dir), path)


HOLD_SUSPECT_USAGE_SQL = with_clean(_PRICED_SQL + f"""
, x AS (SELECT *, ln(CAST(quantity AS DOUBLE)) AS x FROM priced WHERE quantity > 0),
d AS (SELECT *, x - median(x) OVER (PARTITION BY meter) AS d FROM x),
s AS (SELECT *, {NORMAL_SPREAD} * median(abs(d)) OVER (PARTITION BY meter) AS s FROM d)
SELECT event_id, account_id, meter, event_time, quantity, d / s AS score, currency, CAST(amount AS DECIMAL(37,12)) AS amount
FROM s WHERE s > 0 AND d / s > 5
""")
