"""How many accounts are active, over spans that end on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.plans.ingest import clean_events, with_clean

SPANS = (1, 7, 28)


def active_over_spans(activity: DataFrame, group: str, who: str, day: str, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Exact number of different ``who`` seen in the ``spans`` days up to each day, per ``group``.

    An active day counts on its own day and those after it, until the span
    ends or the next active day takes over.  These stretches don't overlap,
    so adding up where they start and end counts everyone once, and no set of
    ids is ever kept.  Days without activity have no row.  Null groups form a
    group of their own.
    """
    days = activity.select(group, who, day).distinct()
    onward = F.lead(day).over(Window.partitionBy(group, who).orderBy(day))
    steps = days.withColumn("_next", onward).select(
        group, day, F.explode(F.array(
            F.struct(F.col(day).alias("at"), F.lit(1).alias("seen"), *[F.lit(1).alias(f"d{s}") for s in spans]),
            *[
                F.struct(
                    F.least(F.date_add(day, s), "_next").alias("at"), F.lit(0).alias("seen"),
                    *[F.lit(-1 if t == s else 0).alias(f"d{t}") for t in spans],
                ) for s in spans
            ],
        )).alias("_s"),
    )
    per_day = steps.groupBy(group, F.col("_s.at").alias(day)).agg(
        F.max("_s.seen").alias("_seen"), *[F.sum(f"_s.d{s}").alias(f"_d{s}") for s in spans]
    )
    # One row per day of a group.
    upto = Window.partitionBy(group).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(group, day, "_seen", *[F.sum(f"_d{s}").over(upto).alias(f"active_{s}d") for s in spans]).where("_seen = 1").drop("_seen")


def rolling_active_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts active on each day, in the week and in the 28 days up to it, per meter and overall (null meter)."""
    events = clean_events(spark, base_dir).select("account_id", "meter", "event_date").distinct()
    both = events.withColumn("meter", F.explode(F.array("meter", F.lit(None).cast("string"))))
    return active_over_spans(both, "meter", "account_id", "event_date").select("event_date", "meter", "active_1d", "active_7d", "active_28d")


_ACTIVE_SQL = "(SELECT count(DISTINCT account_id) FROM m WHERE m.meter IS NOT DISTINCT FROM d.meter AND m.event_date BETWEEN d.event_date - {} AND d.event_date)"
ROLLING_ACTIVE_ACCOUNTS_SQL = with_clean(f"""
, m AS (
  SELECT DISTINCT account_id, meter, event_date FROM clean UNION ALL SELECT DISTINCT account_id, NULL, event_date FROM clean
), d AS (SELECT DISTINCT event_date, meter FROM m)
SELECT event_date, meter, {_ACTIVE_SQL.format(0)}, {_ACTIVE_SQL.format(6)}, {_ACTIVE_SQL.format(27)} FROM d
""")
