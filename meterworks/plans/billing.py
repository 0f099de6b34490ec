"""Pricing and billing of clean usage, and checks of the price list.

Each event is priced by the price-book row in force at its event time for
its meter and its account's plan and currency (an as-of join on validity
intervals).  Money is exact: quantity and unit price are decimals, sums are
exact, and only the final amount is rounded (half away from zero).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.operators.asof import asof_join, validity_intervals
from meterworks.plans.ingest import clean_events, with_clean
from meterworks.sources.sinks import materialise
from meterworks.sources.tables import read_table

PRICE_KEY = ["meter", "plan", "currency"]
MARCH_2026 = ("2026-03-01 00:00:00", "2026-04-01 00:00:00")


def within(lo: str, hi: str) -> Column:
    """event_time in [lo, hi), plus the implied event_date range.

    The date bound is redundant for the result but lets a date-partitioned
    clean table skip every partition outside the month.
    """
    t = F.col("event_time")
    d = F.col("event_date")
    return (
        (t >= F.lit(lo).cast("timestamp"))
        & (t < F.lit(hi).cast("timestamp"))
        & (d >= F.to_date(F.lit(lo).cast("timestamp")))
        & (d <= F.to_date(F.lit(hi).cast("timestamp")))
    )


def price_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of the price book; the highest price_id wins a tie."""
    prices = read_table(spark, base_dir, "price_book").select(
        *PRICE_KEY, "price_id", "effective_from", "unit_price"
    )
    return validity_intervals(prices, PRICE_KEY, "effective_from", "price_id")


def events_with_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    accounts = read_table(spark, base_dir, "accounts").select("account_id", "plan", "currency")
    return clean_events(spark, base_dir).join(accounts, "account_id", "left")


def priced_events(spark: SparkSession, base_dir: str, events: DataFrame | None = None) -> DataFrame:
    ev = events if events is not None else events_with_plan(spark, base_dir)
    priced = asof_join(ev, price_intervals(spark, base_dir), PRICE_KEY, "event_time", "effective_from")
    return priced.withColumn("amount", F.col("quantity") * F.col("unit_price"))


def asof_event_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean event with the unit price in force at its event time."""
    return priced_events(spark, base_dir).select(
        "event_id", "meter", "plan", "currency", "price_id", "effective_from", "unit_price", "amount"
    )


_PRICED_SQL = """
, p AS (
  SELECT * FROM price_book
  QUALIFY row_number() OVER (PARTITION BY meter, plan, currency, effective_from ORDER BY price_id DESC) = 1
), iv AS (
  SELECT *, lead(effective_from) OVER (PARTITION BY meter, plan, currency ORDER BY effective_from) AS valid_to FROM p
), priced AS (
  SELECT c.*, a.plan, a.currency, iv.price_id, iv.effective_from, iv.unit_price,
         CAST(c.quantity AS DECIMAL(38,6)) * iv.unit_price AS amount
  FROM clean c JOIN accounts a ON c.account_id = a.account_id
  LEFT JOIN iv ON iv.meter = c.meter AND iv.plan = a.plan AND iv.currency = a.currency
    AND iv.effective_from <= c.event_time AND (iv.valid_to IS NULL OR c.event_time < iv.valid_to)
)
"""

ASOF_EVENT_PRICES_SQL = with_clean(_PRICED_SQL + """
SELECT event_id, meter, plan, currency, price_id, effective_from, unit_price,
       CAST(amount AS DECIMAL(37,12)) AS amount FROM priced
""")


def bill_usage_monthly(spark: SparkSession, base_dir: str, month: tuple[str, str] = MARCH_2026) -> DataFrame:
    """Invoice lines per account and meter for one billing month."""
    ev = events_with_plan(spark, base_dir).where(within(*month))
    priced = priced_events(spark, base_dir, ev)
    return priced.groupBy("account_id", "meter", "plan", "currency").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("quantity").cast("decimal(38,6)").alias("quantity"),
        F.round(F.sum("amount"), 2).cast("decimal(38,2)").alias("amount"),
        F.count(F.when(F.col("price_id").isNull(), 1)).alias("unpriced_events"),
    )


BILL_USAGE_MONTHLY_SQL = with_clean(_PRICED_SQL + """
SELECT account_id, meter, plan, currency, count(*) AS events,
  CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity,
  CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS amount,
  count(*) FILTER (WHERE price_id IS NULL) AS unpriced_events
FROM priced
WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY account_id, meter, plan, currency
""")


def write_bill_month(spark: SparkSession, base_dir: str, out_path: str, month: tuple[str, str] = MARCH_2026) -> None:
    """Write one month's invoice lines, replacing only that month's partition."""
    lines = bill_usage_monthly(spark, base_dir, month).withColumn(
        "billing_month", F.lit(month[0][:7])
    )
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "billing_month"
    ).parquet(out_path)


def top_accounts_by_amount(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per currency, the k accounts with the largest billed amount of the month."""
    lines = bill_usage_monthly(spark, base_dir)
    per_account = (
        lines.groupBy("currency", "account_id")
        .agg(F.sum("amount").alias("amount"))
        .where(F.col("amount").isNotNull())
    )
    # row_number() <= k is planned with a partial top-k per partition before
    # the shuffle, so each currency's window sees at most k rows per task.
    w = Window.partitionBy("currency").orderBy(F.col("amount").desc(), F.col("account_id").asc())
    return (
        per_account.withColumn("pos", F.row_number().over(w).cast("int"))
        .where(F.col("pos") <= k)
        .select("currency", "pos", "account_id", F.col("amount").cast("decimal(38,2)").alias("amount"))
    )


TOP_ACCOUNTS_BY_AMOUNT_SQL = with_clean(_PRICED_SQL + """
, lines AS (
  SELECT account_id, meter, plan, currency, round(sum(amount), 2) AS amount FROM priced
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  GROUP BY ALL
), acc AS (
  SELECT currency, account_id, sum(amount) AS amount FROM lines GROUP BY ALL HAVING sum(amount) IS NOT NULL
)
SELECT currency, CAST(pos AS INTEGER) AS pos, account_id, CAST(amount AS DECIMAL(38,2)) AS amount FROM (
  SELECT *, row_number() OVER (PARTITION BY currency ORDER BY amount DESC, account_id) AS pos FROM acc
) t WHERE pos <= 10
""")


def events_without_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events with no price in force, per meter, plan and currency."""
    first_price = (
        read_table(spark, base_dir, "price_book")
        .groupBy(*PRICE_KEY)
        .agg(F.min("effective_from").alias("_first"))
    )
    ev = events_with_plan(spark, base_dir).join(first_price, PRICE_KEY, "left")
    return (
        ev.where(F.col("_first").isNull() | (F.col("event_time") < F.col("_first")))
        .groupBy(*PRICE_KEY)
        .agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("earliest"))
    )


EVENTS_WITHOUT_PRICE_SQL = with_clean("""
SELECT c.meter, a.plan, a.currency, count(*) AS events, min(c.event_time) AS earliest
FROM clean c JOIN accounts a ON c.account_id = a.account_id
WHERE NOT EXISTS (SELECT 1 FROM price_book p WHERE p.meter = c.meter AND p.plan = a.plan
                  AND p.currency = a.currency AND p.effective_from <= c.event_time)
GROUP BY ALL
""")


def price_book_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price keys defined by two or more rows at the same start instant."""
    prices = read_table(spark, base_dir, "price_book")
    return (
        prices.groupBy(*PRICE_KEY, "effective_from")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_list("price_id")).alias("price_ids"),
            F.countDistinct("unit_price").alias("distinct_prices"),
        )
        .where(F.col("rows") >= 2)
        .withColumn("conflicting", F.col("distinct_prices") > 1)
    )


PRICE_BOOK_CONFLICTS_SQL = """
SELECT meter, plan, currency, effective_from, count(*) AS rows, list_sort(list(price_id)) AS price_ids,
       count(DISTINCT unit_price) AS distinct_prices, count(DISTINCT unit_price) > 1 AS conflicting
FROM price_book GROUP BY ALL HAVING count(*) >= 2
"""


def _outages(spark: SparkSession, base_dir: str) -> DataFrame:
    o = read_table(spark, base_dir, "outages")
    return o.withColumn("_region", F.lower(F.btrim(F.col("region"), F.lit(" \t\n\r"))))


def outage_affected_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per outage, the clean usage inside it: events, accounts and quantity."""
    outages = _outages(spark, base_dir)
    ev = clean_events(spark, base_dir).select("region", "meter", "event_time", "account_id", "quantity")
    # The outage log is a fixed-size list (tens of rows), broadcast to every
    # event partition; joining on region alone would leave six hot keys.
    o = F.broadcast(outages.select("outage_id", "_region", F.col("meter").alias("_o_meter"), "started_at", "ended_at"))
    hits = ev.join(
        o,
        (ev["region"] == o["_region"])
        & (o["_o_meter"].isNull() | (ev["meter"] == o["_o_meter"]))
        & (o["started_at"] <= ev["event_time"])
        & (o["ended_at"].isNull() | (ev["event_time"] < o["ended_at"])),
    )
    per_outage = hits.groupBy("outage_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("account_id").alias("accounts"),
        F.sum("quantity").cast("decimal(38,6)").alias("quantity"),
    )
    return outages.select("outage_id", "region", "severity").join(per_outage, "outage_id", "left").select(
        "outage_id", "region", "severity",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        "quantity",
    )


OUTAGE_AFFECTED_USAGE_SQL = with_clean("""
SELECT o.outage_id, o.region, o.severity, count(c.event_id) AS events,
  count(DISTINCT c.account_id) AS accounts, CAST(sum(c.quantity) AS DECIMAL(38,6)) AS quantity
FROM outages o LEFT JOIN clean c
  ON c.region = lower(trim(o.region, ' ' || chr(9) || chr(10) || chr(13)))
 AND (o.meter IS NULL OR c.meter = o.meter)
 AND o.started_at <= c.event_time AND (o.ended_at IS NULL OR c.event_time < o.ended_at)
GROUP BY o.outage_id, o.region, o.severity
""")


def outage_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of outages in one region whose time ranges overlap."""
    o = _outages(spark, base_dir).select("outage_id", "_region", "started_at", "ended_at")
    a = o.alias("a")
    b = o.alias("b")
    pairs = a.join(
        b,
        (F.col("a._region") == F.col("b._region"))
        & (F.col("a.outage_id") < F.col("b.outage_id"))
        & (F.col("b.ended_at").isNull() | (F.col("a.started_at") < F.col("b.ended_at")))
        & (F.col("a.ended_at").isNull() | (F.col("b.started_at") < F.col("a.ended_at"))),
    )
    end = F.least(F.col("a.ended_at"), F.col("b.ended_at"))
    start = F.greatest(F.col("a.started_at"), F.col("b.started_at"))
    return pairs.select(
        F.col("a.outage_id").alias("first_id"),
        F.col("b.outage_id").alias("second_id"),
        F.col("a._region").alias("region"),
        start.alias("overlap_start"),
        end.alias("overlap_end"),
        F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint").alias("overlap_seconds"),
    )


OUTAGE_OVERLAPS_SQL = """
WITH o AS (SELECT *, lower(trim(region, ' ' || chr(9) || chr(10) || chr(13))) AS r FROM outages)
SELECT a.outage_id AS first_id, b.outage_id AS second_id, a.r AS region,
  greatest(a.started_at, b.started_at) AS overlap_start,
  CASE WHEN a.ended_at IS NULL THEN b.ended_at WHEN b.ended_at IS NULL THEN a.ended_at
       ELSE least(a.ended_at, b.ended_at) END AS overlap_end,
  CAST(floor((epoch_us(CASE WHEN a.ended_at IS NULL THEN b.ended_at WHEN b.ended_at IS NULL THEN a.ended_at
       ELSE least(a.ended_at, b.ended_at) END) - epoch_us(greatest(a.started_at, b.started_at))) / 1000000) AS BIGINT) AS overlap_seconds
FROM o a JOIN o b ON a.r = b.r AND a.outage_id < b.outage_id
 AND (b.ended_at IS NULL OR a.started_at < b.ended_at) AND (a.ended_at IS NULL OR b.started_at < a.ended_at)
"""


def credit_limit_breaches(spark: SparkSession, base_dir: str, month: tuple[str, str] = MARCH_2026) -> DataFrame:
    """Accounts whose month-to-date billed amount passes their credit limit.

    Events are priced as in the invoice lines (unpriced events add nothing).
    Per account the exact amount is summed per event day and accumulated
    over the month; the breach day is the first day on which the running
    amount is above ``credit_limit``.  Accounts without a credit limit are
    never in breach.  One row per account in breach: the limit, the breach
    day, the running amount on that day and the month's total amount, the
    amounts rounded half away from zero to cents.  The per-account window
    holds at most one row per day of the month.
    """
    ev = events_with_plan(spark, base_dir).where(within(*month))
    daily = (
        priced_events(spark, base_dir, ev)
        .where(F.col("amount").isNotNull())
        .groupBy("account_id", "currency", "event_date")
        .agg(F.sum("amount").alias("_day"))
    )
    limits = read_table(spark, base_dir, "accounts").where(F.col("credit_limit").isNotNull()).select(
        "account_id", "credit_limit"
    )
    w = Window.partitionBy("account_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.join(limits, "account_id").withColumn("_mtd", F.sum("_day").over(w)).withColumn(
        "_total", F.sum("_day").over(Window.partitionBy("account_id"))
    )
    first = (
        running.where(F.col("_mtd") > F.col("credit_limit"))
        .groupBy("account_id", "currency", "credit_limit")
        .agg(F.min(F.struct("event_date", "_mtd", "_total")).alias("_b"))
    )
    return first.select(
        "account_id",
        "currency",
        "credit_limit",
        F.col("_b.event_date").alias("breach_date"),
        F.round(F.col("_b._mtd"), 2).cast("decimal(38,2)").alias("amount_at_breach"),
        F.round(F.col("_b._total"), 2).cast("decimal(38,2)").alias("month_amount"),
    )


CREDIT_LIMIT_BREACHES_SQL = with_clean(_PRICED_SQL + """
, daily AS (
  SELECT account_id, currency, event_date, sum(amount) AS day_amount FROM priced
  WHERE amount IS NOT NULL
    AND event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  GROUP BY ALL
), run AS (
  SELECT d.*, a.credit_limit,
    sum(day_amount) OVER (PARTITION BY d.account_id ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd,
    sum(day_amount) OVER (PARTITION BY d.account_id) AS total
  FROM daily d JOIN accounts a ON a.account_id = d.account_id
  WHERE a.credit_limit IS NOT NULL
)
SELECT account_id, currency, credit_limit, event_date AS breach_date,
  CAST(round(mtd, 2) AS DECIMAL(38,2)) AS amount_at_breach, CAST(round(total, 2) AS DECIMAL(38,2)) AS month_amount
FROM run WHERE mtd > credit_limit
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY event_date) = 1
""")


def bill_usage_by_plan_version(
    spark: SparkSession, base_dir: str, month: tuple[str, str] = MARCH_2026
) -> DataFrame:
    """Invoice lines priced with the plan and currency in force at each event.

    Like the monthly invoice lines, but an event's plan and currency come
    from the account's type-2 history at its event time (the highest
    version covering the instant), so a plan change mid-month splits the
    account's usage into one line per plan and currency.  Events with no
    version in force (before the first one, or after a delete) form lines
    with null plan and currency and count as unpriced.
    """
    from meterworks.plans.accounts import account_history

    ev = clean_events(spark, base_dir).where(within(*month)).select(
        "event_id", "account_id", "meter", "quantity", "event_time"
    )
    # A table of their own lets Spark broadcast few versions, or split the events of a very active account.
    versions = materialise(
        account_history(spark, base_dir).select("account_id", "version", "valid_from", "valid_to", "plan", "currency"), "versions"
    )
    hit = asof_join(ev, versions, ["account_id"], "event_time", "valid_from")
    # Versions may overlap when commit times go backwards; the highest wins.
    in_force = hit.groupBy("event_id", "account_id", "meter", "quantity", "event_time").agg(
        F.max_by(F.struct("plan", "currency"), F.col("version")).alias("_v")
    ).select("event_id", "account_id", "meter", "quantity", "event_time", "_v.plan", "_v.currency")
    priced = priced_events(spark, base_dir, in_force)
    return priced.groupBy("account_id", "meter", "plan", "currency").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("quantity").cast("decimal(38,6)").alias("quantity"),
        F.round(F.sum("amount"), 2).cast("decimal(38,2)").alias("amount"),
        F.count(F.when(F.col("price_id").isNull(), 1)).alias("unpriced_events"),
    )


def outage_credit_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage inside outages of its region and meter, priced, as the basis of service credits.

    One line per account and meter.  Each event meets all outages of its
    region at once, as an array, so one inside several outages counts once.
    """
    outage = F.struct("outage_id", F.col("meter").alias("on_meter"), "started_at", "ended_at")
    by_region = _outages(spark, base_dir).groupBy("_region").agg(F.collect_list(outage).alias("_outages"))
    # The outage log is a fixed-size list (tens of rows).
    near = events_with_plan(spark, base_dir).join(F.broadcast(by_region), F.col("region") == F.col("_region"))
    hits = F.filter(
        "_outages",
        lambda o: (o["on_meter"].isNull() | (o["on_meter"] == F.col("meter")))
        & (o["started_at"] <= F.col("event_time"))
        & (o["ended_at"].isNull() | (F.col("event_time") < o["ended_at"])),
    )
    hit = near.withColumn("_hits", hits["outage_id"]).drop("_outages", "_region").where(F.size("_hits") > 0)
    return priced_events(spark, base_dir, hit).groupBy("account_id", "meter", "currency").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_hits")))).alias("outage_ids"),
        F.count(F.lit(1)).alias("events"),
        F.sum("quantity").cast("decimal(38,6)").alias("quantity"),
        F.round(F.sum("amount"), 2).cast("decimal(38,2)").alias("amount"),
        F.count(F.when(F.col("price_id").isNull(), 1)).alias("unpriced_events"),
    )


OUTAGE_CREDIT_NOTES_SQL = with_clean(_PRICED_SQL + """
, hits AS (
  SELECT c.event_id, o.outage_id FROM clean c JOIN outages o
    ON c.region = lower(trim(o.region, ' ' || chr(9) || chr(10) || chr(13)))
   AND (o.meter IS NULL OR c.meter = o.meter)
   AND o.started_at <= c.event_time AND (o.ended_at IS NULL OR c.event_time < o.ended_at)
), ids AS (
  SELECT account_id, meter, list_sort(list(DISTINCT outage_id)) AS outage_ids
  FROM hits JOIN priced USING (event_id) GROUP BY ALL
), lines AS (
  SELECT account_id, meter, currency, count(*) AS events, sum(quantity) AS quantity, round(sum(amount), 2) AS amount,
    count(*) FILTER (WHERE price_id IS NULL) AS unpriced_events
  FROM priced WHERE event_id IN (SELECT event_id FROM hits) GROUP BY ALL
)
SELECT account_id, meter, currency, outage_ids, events, CAST(quantity AS DECIMAL(38,6)) AS quantity,
  CAST(amount AS DECIMAL(38,2)) AS amount, unpriced_events
FROM lines JOIN ids USING (account_id, meter)
""")


def invoice_late_adjustments(spark: SparkSession, base_dir: str, month: tuple[str, str] = MARCH_2026) -> DataFrame:
    """What usage that arrived after the month's invoices closed changes on each invoice line.

    Invoices close when the month ends.  Adding the adjustments to the lines
    as they were invoiced gives ``bill_usage_monthly``; lines without late
    usage aren't listed.
    """
    ev = events_with_plan(spark, base_dir).where(within(*month))
    late = F.coalesce(F.col("ingested_at") >= F.lit(month[1]).cast("timestamp"), F.lit(False))
    rounded = lambda amount: F.coalesce(F.round(F.sum(amount), 2), F.lit(0)).cast("decimal(38,2)")
    lines = priced_events(spark, base_dir, ev).groupBy("account_id", "meter", "currency").agg(
        F.count(F.when(late, 1)).alias("late_events"),
        F.sum(F.when(late, F.col("quantity"))).cast("decimal(38,6)").alias("late_quantity"),
        rounded(F.when(~late, F.col("amount"))).alias("invoiced_amount"),
        rounded(F.col("amount")).alias("final_amount"),
    )
    return lines.where("late_events > 0").withColumn(
        "adjustment", (F.col("final_amount") - F.col("invoiced_amount")).cast("decimal(38,2)")
    )


INVOICE_LATE_ADJUSTMENTS_SQL = with_clean(_PRICED_SQL + """
, lines AS (
  SELECT account_id, meter, currency,
    count(*) FILTER (WHERE ingested_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00') AS late_events,
    sum(quantity) FILTER (WHERE ingested_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00') AS late_quantity,
    coalesce(round(sum(amount) FILTER (WHERE ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'), 2), 0) AS invoiced,
    coalesce(round(sum(amount), 2), 0) AS final
  FROM priced
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  GROUP BY ALL
)
SELECT account_id, meter, currency, late_events, CAST(late_quantity AS DECIMAL(38,6)) AS late_quantity,
  CAST(invoiced AS DECIMAL(38,2)) AS invoiced_amount, CAST(final AS DECIMAL(38,2)) AS final_amount,
  CAST(final - invoiced AS DECIMAL(38,2)) AS adjustment
FROM lines WHERE late_events > 0
""")


def write_late_adjustments(
    spark: SparkSession, base_dir: str, out_path: str, month: tuple[str, str] = MARCH_2026
) -> None:
    """Write one month's adjustments to a table of their own; a rerun replaces that month's, even by none."""
    lines = invoice_late_adjustments(spark, base_dir, month)
    lines.write.mode("overwrite").parquet(os.path.join(out_path, f"billing_month={month[0][:7]}"))
