"""Aggregate reports over the clean usage events.

All of these read the clean events of ``ingest`` and aggregate them.  Sums of
quantities are exact decimals.  Grouping keys that include the account are
safe with the hot account because Spark aggregates partially on the map side
before shuffling; distinct counts are planned as a two-level aggregation
keyed by (group, account) and so fold the hot account per partition too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.functions.text import norm_lower
from meterworks.operators.quantiles import exact_percentiles
from meterworks.plans.ingest import (
    FIRST_ORDER_SQL,
    KNOWN_METERS,
    WIDE_COLUMNS,
    canonical_meter,
    clean_events,
    first_deliveries,
    with_clean,
)
from meterworks.sources.tables import read_table

QTY = "decimal(38,6)"


def _qty_sum(c: str = "quantity"):
    return F.sum(c).cast(QTY)


def usage_by_region_meter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage totals and distinct accounts per region and meter."""
    ev = clean_events(spark, base_dir)
    return ev.groupBy("region", "meter").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("account_id").alias("accounts"),
        _qty_sum().alias("quantity"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
    )


USAGE_BY_REGION_METER_SQL = with_clean("""
SELECT region, meter, count(*) AS events, count(DISTINCT account_id) AS accounts,
       CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM clean GROUP BY region, meter
""")


def approx_distinct_accounts(spark: SparkSession, base_dir: str, lg_entries: int = 12) -> DataFrame:
    """Approximate distinct accounts per UTC day and meter.

    A theta sketch per group is exact while the group holds fewer than
    2**lg_entries accounts and estimates within about 2% beyond; sketches
    merge across partitions, so each group is reduced map-side.
    """
    ev = clean_events(spark, base_dir)
    return ev.groupBy("event_date", "meter").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("account_id", lg_entries)).alias("approx_accounts"),
        F.count(F.lit(1)).alias("events"),
    )


def usage_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals for (region, meter, day), (region, meter), (region) and ()."""
    ev = clean_events(spark, base_dir)
    return ev.rollup("region", "meter", "event_date").agg(
        F.grouping("region").cast("int").alias("region_all"),
        F.grouping("meter").cast("int").alias("meter_all"),
        F.grouping("event_date").cast("int").alias("date_all"),
        F.count(F.lit(1)).alias("events"),
        _qty_sum().alias("quantity"),
    ).select(
        "region", "meter", "event_date", "region_all", "meter_all", "date_all", "events", "quantity"
    )


USAGE_ROLLUP_SQL = with_clean("""
SELECT region, meter, event_date,
  CAST(grouping(region) AS INTEGER) AS region_all,
  CAST(grouping(meter) AS INTEGER) AS meter_all,
  CAST(grouping(event_date) AS INTEGER) AS date_all,
  count(*) AS events, CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity
FROM clean GROUP BY ROLLUP (region, meter, event_date)
""")


def _with_plan(spark: SparkSession, base_dir: str, ev: DataFrame) -> DataFrame:
    accounts = read_table(spark, base_dir, "accounts").select("account_id", "plan", "currency")
    return ev.join(accounts, "account_id", "left")


def usage_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eight subsets of (plan, region, meter) over clean usage."""
    ev = _with_plan(spark, base_dir, clean_events(spark, base_dir))
    return ev.cube("plan", "region", "meter").agg(
        F.grouping("plan").cast("int").alias("plan_all"),
        F.grouping("region").cast("int").alias("region_all"),
        F.grouping("meter").cast("int").alias("meter_all"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("account_id").alias("accounts"),
        _qty_sum().alias("quantity"),
    ).select(
        "plan", "region", "meter", "plan_all", "region_all", "meter_all", "events", "accounts", "quantity"
    )


USAGE_CUBE_SQL = with_clean("""
SELECT plan, region, meter,
  CAST(grouping(plan) AS INTEGER) AS plan_all,
  CAST(grouping(region) AS INTEGER) AS region_all,
  CAST(grouping(meter) AS INTEGER) AS meter_all,
  count(*) AS events, count(DISTINCT clean.account_id) AS accounts,
  CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity
FROM clean LEFT JOIN accounts a ON clean.account_id = a.account_id
GROUP BY CUBE (plan, region, meter)
""")

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def quantity_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact nearest-rank median, 95th and 99th percentile of quantity per meter."""
    ev = clean_events(spark, base_dir)
    return exact_percentiles(ev, ["meter"], "quantity", PERCENTILES, count_name="events")


QUANTITY_PERCENTILES_SQL = with_clean("""
SELECT meter, count(*) AS events,
  quantile_disc(quantity, 0.5) AS p50, quantile_disc(quantity, 0.95) AS p95,
  quantile_disc(quantity, 0.99) AS p99
FROM clean GROUP BY meter
""")


def approx_quantity_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of quantity per meter and day (rank error 1/accuracy)."""
    ev = clean_events(spark, base_dir)
    q = F.percentile_approx(F.col("quantity").cast("double"), [0.5, 0.95, 0.99], accuracy)
    return ev.groupBy("meter", "event_date").agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q")
    ).select(
        "meter", "event_date", "events",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_accounts(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of the raw feed's rows.

    Counts are folded map-side per partition before one shuffle of at most
    (partitions x accounts) partial counts, so the counts are exact at the
    cost of an approximate method; the one-row total rides along as a
    broadcast of one row.
    """
    raw = read_table(spark, base_dir, "meter_events").where(F.col("account_id").isNotNull())
    per_account = raw.groupBy("account_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = raw.agg(F.count(F.lit(1)).alias("_total"))
    return (
        per_account.join(
            F.broadcast(total),
            F.col("approx_rows").cast("decimal(38,6)") >= F.col("_total").cast("decimal(38,6)") * F.lit(share).cast("decimal(10,6)"),
        )
        .select(
            "account_id",
            "approx_rows",
            (F.col("approx_rows").cast("double") / F.col("_total").cast("double")).alias("share"),
        )
    )


def customer_daily(ev: DataFrame) -> DataFrame:
    return ev.groupBy("account_id", "meter", "event_date").agg(
        F.count(F.lit(1)).alias("events"), _qty_sum().alias("quantity")
    )


def with_month_to_date(daily: DataFrame) -> DataFrame:
    """Add the running month-to-date total; a window holds at most 31 days."""
    w = (
        Window.partitionBy("account_id", "meter", F.trunc("event_date", "month"))
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily.withColumn("mtd_quantity", F.sum("quantity").over(w).cast(QTY))


def daily_usage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily usage per account and meter with the month-to-date running total."""
    return with_month_to_date(customer_daily(clean_events(spark, base_dir)))


DAILY_USAGE_REPORT_SQL = with_clean("""
SELECT account_id, meter, event_date, events, quantity,
  CAST(sum(quantity) OVER (PARTITION BY account_id, meter, date_trunc('month', event_date)
       ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS mtd_quantity
FROM (SELECT account_id, meter, event_date, count(*) AS events,
             CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity
      FROM clean GROUP BY ALL) d
""")


def account_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: first and last event, active days and meters used."""
    ev = clean_events(spark, base_dir)
    return ev.groupBy("account_id").agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.countDistinct("event_date").alias("active_days"),
        F.array_sort(F.collect_set("meter")).alias("meters"),
    )


ACCOUNT_ACTIVITY_SPAN_SQL = with_clean("""
SELECT account_id, min(event_time) AS first_event, max(event_time) AS last_event,
  count(DISTINCT event_date) AS active_days, list_sort(list_distinct(list(meter))) AS meters
FROM clean GROUP BY account_id
""")


def tag_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct accounts per normalised client tag."""
    ev = clean_events(spark, base_dir, wide=True)
    tags = F.array_distinct(F.filter(F.transform("tags", lambda t: norm_lower(t)), lambda t: t != ""))
    return (
        ev.select("account_id", F.explode(tags).alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("account_id").alias("accounts"))
    )


TAG_USAGE_SQL = with_clean("""
SELECT tag, count(*) AS events, count(DISTINCT account_id) AS accounts FROM (
  SELECT DISTINCT event_id, account_id, lower(trim(t, ' ' || chr(9) || chr(10) || chr(13))) AS tag
  FROM (SELECT event_id, account_id, unnest(tags) AS t FROM clean) x
) y WHERE tag IS NOT NULL AND tag <> ''
GROUP BY tag
""")


def client_version_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of clean events per client and major client version."""
    ev = clean_events(spark, base_dir, wide=True)
    digits = F.regexp_extract(F.col("attrs.client_version"), r"^(\d+)", 1)
    major = F.when(digits != "", digits.try_cast("int"))
    grouped = ev.groupBy(F.col("attrs.client").alias("client"), major.alias("major")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.col("attrs.retries")), F.lit(0)).cast("bigint").alias("retries"),
    )
    # The grouped result has one row per client and version: a handful of
    # rows, so the grand total over it is a single small window.
    total = F.sum("events").over(Window.partitionBy())
    return grouped.select(
        "client", "major", "events",
        (F.col("events").cast("double") / total.cast("double")).alias("share"),
        "retries",
    )


CLIENT_VERSION_SHARE_SQL = with_clean("""
SELECT client, major, count(*) AS events,
  CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share,
  CAST(coalesce(sum(retries), 0) AS BIGINT) AS retries
FROM (SELECT attrs.client AS client,
             TRY_CAST(nullif(regexp_extract(attrs.client_version, '^(\\d+)', 1), '') AS INTEGER) AS major,
             attrs.retries AS retries
      FROM clean) t
GROUP BY client, major
""")


def meter_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw meter spellings with the canonical meter each maps to."""
    raw = read_table(spark, base_dir, "meter_events")
    counted = raw.groupBy(F.col("meter").alias("raw_meter")).agg(F.count(F.lit(1)).alias("rows"))
    canon = canonical_meter("raw_meter")
    return counted.select(
        "raw_meter",
        canon.alias("canonical"),
        F.coalesce(F.col("raw_meter") == canon, F.lit(False)).alias("is_canonical"),
        "rows",
    )


_KNOWN_LIST = ", ".join(f"'{m}'" for m in KNOWN_METERS)
METER_NAME_VARIANTS_SQL = f"""
SELECT raw_meter, canonical, coalesce(raw_meter = canonical, false) AS is_canonical, rows FROM (
  SELECT meter AS raw_meter,
    CASE WHEN lower(trim(meter, ' ' || chr(9) || chr(10) || chr(13))) IN ({_KNOWN_LIST})
         THEN lower(trim(meter, ' ' || chr(9) || chr(10) || chr(13))) END AS canonical,
    count(*) AS rows
  FROM meter_events GROUP BY meter
) t
"""


def ingest_lag_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery delay per source and ingest day, from first deliveries."""
    raw = read_table(spark, base_dir, "meter_events").drop(*WIDE_COLUMNS)
    first = first_deliveries(raw).where(
        F.col("event_time").isNotNull()
    )
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    minute, hour = 60 * 1_000_000, 3600 * 1_000_000
    return (
        first.select("source", F.to_date("ingested_at").alias("ingest_date"), lag_us.alias("_lag"))
        .groupBy("source", "ingest_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("_lag") < 0, 1)).alias("ahead"),
            F.count(F.when((F.col("_lag") >= 0) & (F.col("_lag") < minute), 1)).alias("on_time"),
            F.count(F.when((F.col("_lag") >= minute) & (F.col("_lag") < hour), 1)).alias("late"),
            F.count(F.when(F.col("_lag") >= hour, 1)).alias("very_late"),
            (F.max("_lag") / F.lit(1e6)).alias("max_lag_seconds"),
        )
    )


INGEST_LAG_BY_SOURCE_SQL = f"""
WITH f AS (
  SELECT * FROM meter_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {FIRST_ORDER_SQL}) = 1
), l AS (
  SELECT source, CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date,
         epoch_us(ingested_at) - epoch_us(event_time) AS lag
  FROM f WHERE event_time IS NOT NULL
)
SELECT source, ingest_date, count(*) AS events,
  count(*) FILTER (WHERE lag < 0) AS ahead,
  count(*) FILTER (WHERE lag >= 0 AND lag < 60000000) AS on_time,
  count(*) FILTER (WHERE lag >= 60000000 AND lag < 3600000000) AS late,
  count(*) FILTER (WHERE lag >= 3600000000) AS very_late,
  max(lag) / 1e6 AS max_lag_seconds
FROM l GROUP BY source, ingest_date
"""


def events_unknown_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account ids in the raw feed that match no account, with their traffic.

    The feed is folded to one row per account before the join, by account and
    event first, so a very active account is spread over many tasks.
    """
    raw = read_table(spark, base_dir, "meter_events").where(F.col("account_id").isNotNull())
    accounts = read_table(spark, base_dir, "accounts").select("account_id")
    per_account = raw.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("event_id").alias("events"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )
    return per_account.join(accounts, "account_id", "left_anti")


EVENTS_UNKNOWN_ACCOUNTS_SQL = """
SELECT account_id, count(*) AS rows, count(DISTINCT event_id) AS events,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM meter_events e
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = e.account_id)
GROUP BY account_id
"""


def redundant_event_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus exact copies in the raw feed: k - 1 per row repeated k times.

    Grouping the feed by every column would shuffle every full row.  A first
    pass groups only (event_id, ingested_at, hash of the whole row), 24
    bytes per row with map-side partial counts, to find candidate copies;
    equal rows always share a hash.  Only candidate rows, a few percent of
    the feed, are then grouped by every column, which also separates rows
    that merely collide on the hash.
    """
    raw = read_table(spark, base_dir, "meter_events")
    keyed = raw.withColumn("_h", F.xxhash64(*raw.columns))
    candidates = (
        keyed.groupBy("event_id", "ingested_at", "_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("event_id", "ingested_at", "_h")
    )
    return (
        keyed.join(candidates, ["event_id", "ingested_at", "_h"], "left_semi")
        .groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") > 1)
        .select("event_id", "ingested_at", (F.col("_k") - 1).alias("extra_copies"))
    )


REDUNDANT_EVENT_COPIES_SQL = """
SELECT event_id, ingested_at, count(*) - 1 AS extra_copies
FROM meter_events
GROUP BY event_id, account_id, meter, quantity, event_time, ingested_at, region, source, attrs, tags, payload
HAVING count(*) > 1
"""


def conflicting_event_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose deliveries contradict each other in account, meter, quantity or time.

    A field is in disagreement if it has different values, or a value in one
    delivery and none in another.  Extremes and counts tell both, so no
    delivery is kept while grouping.
    """
    raw = read_table(spark, base_dir, "meter_events")
    fields = {"account_id": F.col("account_id"), "meter": norm_lower("meter"), "quantity": F.col("quantity"), "event_time": F.col("event_time")}
    differs = [
        F.when((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))), F.lit(name))
        for name, c in fields.items()
    ]
    return (
        raw.groupBy("event_id")
        .agg(
            F.array_compact(F.array(*differs)).alias("differing"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("quantity").alias("min_quantity"),
            F.max("quantity").alias("max_quantity"),
            F.min("ingested_at").alias("first_received"),
            F.max("ingested_at").alias("last_received"),
        )
        .where(F.size("differing") > 0)
    )


CONFLICTING_EVENT_DELIVERIES_SQL = """
WITH e AS (
  SELECT *, lower(trim(meter, ' ' || chr(9) || chr(10) || chr(13))) AS m FROM meter_events
), f AS (
  SELECT event_id, count(*) AS deliveries, min(quantity) AS min_quantity, max(quantity) AS max_quantity,
    min(ingested_at) AS first_received, max(ingested_at) AS last_received,
    list_filter([
      CASE WHEN count(DISTINCT account_id) + max(CAST(account_id IS NULL AS INT)) > 1 THEN 'account_id' END,
      CASE WHEN count(DISTINCT m) + max(CAST(m IS NULL AS INT)) > 1 THEN 'meter' END,
      CASE WHEN count(DISTINCT quantity) + max(CAST(quantity IS NULL AS INT)) > 1 THEN 'quantity' END,
      CASE WHEN count(DISTINCT event_time) + max(CAST(event_time IS NULL AS INT)) > 1 THEN 'event_time' END
    ], lambda x: x IS NOT NULL) AS differing
  FROM e GROUP BY event_id
)
SELECT event_id, differing, deliveries, min_quantity, max_quantity, first_received, last_received
FROM f WHERE len(differing) > 0
"""
