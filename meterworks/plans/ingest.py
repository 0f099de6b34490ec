"""Ingestion of the raw usage feed into clean events and a quarantine.

The raw feed repeats events (redeliveries, late copies, resends with another
quantity).  Per ``event_id`` only the earliest delivery survives; it is then
normalised and validated.  Every distinct ``event_id`` ends in exactly one of
the clean table or the quarantine table.

Scale notes: the first-delivery pick is one shuffle on ``event_id`` (never a
hot key; the hot account spreads over many ids) with a map-side partial
group limit.  The account check is a left join against the account keys
only; Catalyst broadcasts that key list when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise plans a sort-merge
join whose hot-account partition AQE splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.text import norm_lower
from meterworks.operators.dedup import first_per_key
from meterworks.session import split_skewed_joins
from meterworks.sources.sinks import write_table
from meterworks.sources.tables import read_table

# The six billable meters, in their canonical spelling.
KNOWN_METERS = (
    "api_requests",
    "compute_seconds",
    "storage_gb_hours",
    "egress_gb",
    "build_minutes",
    "seat_days",
)

# Rejection reasons, in the order they are checked.
REASONS = (
    "missing_account",
    "unknown_account",
    "missing_meter",
    "unknown_meter",
    "missing_quantity",
    "missing_event_time",
)

CLEAN_COLUMNS = (
    "event_id",
    "account_id",
    "meter",
    "quantity",
    "event_time",
    "event_date",
    "ingested_at",
    "region",
    "source",
)


def canonical_meter(raw: str | Column) -> Column:
    """The known meter a raw spelling stands for, else null."""
    m = norm_lower(raw)
    return F.when(m.isin(*KNOWN_METERS), m)


# Tie-break among deliveries of one event with equal ingested_at.  Such rows
# should be exact copies; when a feed breaks that, the row with known values
# (nulls last), then the smallest values, wins, so the pick is repeatable.
# Wide columns come last: rows tied on every narrow column agree on every
# narrow output, so jobs that do not need the wide columns drop them before
# the pick and never read or shuffle them.
NARROW_TIE_BREAK = ("event_time", "account_id", "meter", "quantity", "region", "source")
WIDE_COLUMNS = ("payload", "tags", "attrs")
TIE_BREAK = NARROW_TIE_BREAK + WIDE_COLUMNS


def delivery_order(columns: list[str] | None = None) -> list[Column]:
    """Order of deliveries of one event, over the tie-break columns present."""
    present = TIE_BREAK if columns is None else [c for c in TIE_BREAK if c in columns]
    return [F.col("ingested_at").asc()] + [F.col(c).asc_nulls_last() for c in present]


def delivery_rank_struct(*rest: str) -> Column:
    """A struct whose minimum is the first delivery in ``delivery_order``.

    ``rest`` names the columns to carry; tie-break columns among them order
    the struct.
    """
    fields = [F.col("ingested_at")]
    for c in [c for c in TIE_BREAK if c in rest]:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c)]
    return F.struct(*fields, *[F.col(c) for c in rest if c not in TIE_BREAK])


def first_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``event_id``: the delivery with the earliest ``ingested_at``."""
    return first_per_key(raw, ["event_id"], delivery_order(raw.columns))


def classify(first: DataFrame, accounts: DataFrame) -> DataFrame:
    """Normalise first deliveries and attach the first rule each one breaks.

    Adds ``raw_meter`` (as delivered), normalised ``meter`` and ``region``,
    ``event_date`` (UTC) and ``reason``, null for valid rows.  ``account_id``
    is unique in ``accounts``; joining the table as it is lets Spark split the
    rows of a very active account over several tasks.
    """
    keys = accounts.select(F.col("account_id").alias("_known_id"))
    joined = first.join(keys, first["account_id"] == keys["_known_id"], "left")
    meter = norm_lower("meter")
    reason = (
        F.when(F.col("account_id").isNull(), F.lit(REASONS[0]))
        .when(F.col("_known_id").isNull(), F.lit(REASONS[1]))
        .when(F.col("meter").isNull(), F.lit(REASONS[2]))
        .when(~meter.isin(*KNOWN_METERS), F.lit(REASONS[3]))
        .when(F.col("quantity").isNull(), F.lit(REASONS[4]))
        .when(F.col("event_time").isNull(), F.lit(REASONS[5]))
    )
    return (
        joined.withColumn("reason", reason)
        .withColumn("raw_meter", F.col("meter"))
        .withColumn("meter", meter)
        .withColumn("region", norm_lower("region"))
        .withColumn("event_date", F.to_date("event_time"))
        .drop("_known_id")
    )


def classified_events(spark: SparkSession, base_dir: str, wide: bool = False) -> DataFrame:
    """First deliveries with their rejection reason.

    ``wide`` keeps attrs, tags and payload; without it they are never read.
    """
    split_skewed_joins(spark)
    raw = read_table(spark, base_dir, "meter_events")
    if not wide:
        raw = raw.drop(*WIDE_COLUMNS)
    accounts = read_table(spark, base_dir, "accounts")
    return classify(first_deliveries(raw), accounts)


# Session setting naming a clean table written by ``write_ingest``.  When
# set, every job over clean events reads that table (date-partitioned, so
# date filters prune it) instead of collapsing the raw feed again.
CLEAN_TABLE_CONF = "meterworks.cleanEventsPath"


def clean_events(spark: SparkSession, base_dir: str, wide: bool = False) -> DataFrame:
    """Valid first deliveries; ``wide`` adds attrs, tags and payload.

    Computed from the raw feed in ``base_dir``, or read from the clean table
    named by the ``meterworks.cleanEventsPath`` session setting, which must
    have been written by ``write_ingest`` from the same feed.
    """
    split_skewed_joins(spark)
    stored = spark.conf.get(CLEAN_TABLE_CONF, None)
    if stored:
        cols = [c for c in CLEAN_COLUMNS if c != "event_date"] + (list(WIDE_COLUMNS) if wide else [])
        return spark.read.parquet(stored).select(*cols, "event_date")
    return (
        classified_events(spark, base_dir, wide)
        .where(F.col("reason").isNull())
        .drop("reason", "raw_meter")
    )


def ingest_meter_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean usage table: one valid row per event."""
    return clean_events(spark, base_dir).select(*CLEAN_COLUMNS)


def quarantine_meter_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected first deliveries with the first rule each breaks."""
    return (
        classified_events(spark, base_dir)
        .where(F.col("reason").isNotNull())
        .select(
            "event_id",
            "reason",
            "account_id",
            F.col("raw_meter").alias("meter"),
            "ingested_at",
        )
    )


def write_ingest(spark: SparkSession, base_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Write the clean table (partitioned by event_date) and the quarantine.

    Both writes replace what an earlier run wrote, so a rerun over the same
    input leaves the same tables.  The clean table keeps attrs, tags and
    payload of the surviving delivery.
    """
    classified = classified_events(spark, base_dir, wide=True)
    clean = classified.where(F.col("reason").isNull()).drop("reason", "raw_meter")
    write_table(
        clean.select(*CLEAN_COLUMNS, "attrs", "tags", "payload"),
        clean_path,
        partition_by=["event_date"],
        replace_all=True,
    )
    quarantine = classified.where(F.col("reason").isNotNull()).select(
        "event_id", "reason", "account_id", F.col("raw_meter").alias("meter"), "ingested_at"
    )
    write_table(quarantine, quarantine_path)


# Reference SQL (DuckDB dialect) for the clean and rejected events; the
# other queries over clean usage build on CLEAN_EVENTS_SQL as a CTE body.
_WS = "' ' || chr(9) || chr(10) || chr(13)"
FIRST_ORDER_SQL = (
    "ingested_at, event_time NULLS LAST, account_id NULLS LAST, meter NULLS LAST, "
    "quantity NULLS LAST, region NULLS LAST, source NULLS LAST, payload NULLS LAST, "
    "tags NULLS LAST, attrs NULLS LAST"
)
CLASSIFIED_EVENTS_SQL = f"""
SELECT e.*, a.account_id IS NOT NULL AS known,
       lower(trim(e.meter, {_WS})) AS meter_norm,
       lower(trim(e.region, {_WS})) AS region_norm,
       CAST(timezone('UTC', e.event_time) AS DATE) AS event_date,
       CASE
         WHEN e.account_id IS NULL THEN 'missing_account'
         WHEN a.account_id IS NULL THEN 'unknown_account'
         WHEN e.meter IS NULL THEN 'missing_meter'
         WHEN lower(trim(e.meter, {_WS})) NOT IN
              ('api_requests','compute_seconds','storage_gb_hours','egress_gb','build_minutes','seat_days')
           THEN 'unknown_meter'
         WHEN e.quantity IS NULL THEN 'missing_quantity'
         WHEN e.event_time IS NULL THEN 'missing_event_time'
       END AS reason
FROM (
  SELECT * FROM meter_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {FIRST_ORDER_SQL}) = 1
) e
LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON e.account_id = a.account_id
"""

CLEAN_EVENTS_SQL = f"""
SELECT event_id, account_id, meter_norm AS meter, quantity, event_time, event_date,
       ingested_at, region_norm AS region, source, attrs, tags, payload
FROM ({CLASSIFIED_EVENTS_SQL}) c
WHERE reason IS NULL
"""

INGEST_METER_EVENTS_SQL = f"""
SELECT event_id, account_id, meter, quantity, event_time, event_date, ingested_at, region, source
FROM ({CLEAN_EVENTS_SQL}) t
"""

QUARANTINE_METER_EVENTS_SQL = f"""
SELECT event_id, reason, account_id, meter, ingested_at
FROM ({CLASSIFIED_EVENTS_SQL}) c
WHERE reason IS NOT NULL
"""


def with_clean(body: str) -> str:
    """Reference SQL with the clean events available as ``clean``."""
    return f"WITH clean AS ({CLEAN_EVENTS_SQL})\n{body}"
