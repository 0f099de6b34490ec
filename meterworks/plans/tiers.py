"""Percentiles of usage for any span of days, from stored daily summaries.

Each day keeps one small quantile sketch and the exact event count per meter.
A question about a span merges the sketches of its days and reads no event
again; a new day only adds its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.plans.ingest import clean_events
from meterworks.session import new_work_path
from meterworks.sources.sinks import write_table

SUMMARY_SCHEMA = "meter string, events bigint, sketch binary, event_date date"
MARCH = (dt.date(2026, 3, 1), dt.date(2026, 3, 31))
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Sketch size: rank errors stay near 0.3% of the events, also after merging, and
# spans of up to about this many events are exact.  A sketch takes at most some 30 KB.
SKETCH_K = 1000


def write_daily_summaries(spark: SparkSession, base_dir: str, path: str, first: dt.date, last: dt.date) -> None:
    """Summarise the clean events of the days ``first`` to ``last``; other stored days stay as they are."""
    events = clean_events(spark, base_dir).where(F.col("event_date").between(F.lit(first), F.lit(last)))
    daily = events.groupBy("event_date", "meter").agg(
        F.count(F.lit(1)).alias("events"), F.kll_sketch_agg_double(F.col("quantity").cast("double"), SKETCH_K).alias("sketch")
    )
    write_table(daily.select("meter", "events", "sketch", "event_date"), path, partition_by=["event_date"])


def span_percentiles(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Percentiles per meter for every span of days between ``first`` and ``last`` with events.

    For each first day of a span, one pass over the days after it merges their
    sketches one by one, so every span costs one merge.  The work depends on
    the number of days and meters only.
    """
    stored = summaries.where(F.col("event_date").between(F.lit(first), F.lit(last)))
    # Days without events end spans, too.
    days = stored.select("meter").distinct().withColumn("event_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    started = days.join(stored, ["meter", "event_date"], "left").withColumn(
        "from_date", F.explode(F.sequence(F.lit(first), F.col("event_date")))
    )
    upto = Window.partitionBy("meter", "from_date").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    spans = started.select(
        "meter", "from_date", F.col("event_date").alias("to_date"),
        F.sum("events").over(upto).alias("events"), F.kll_merge_agg_double("sketch", SKETCH_K).over(upto).alias("_all"),
    ).where("events > 0")
    return spans.select(
        "meter", "from_date", "to_date", "events",
        *[F.kll_sketch_get_quantile_double("_all", F.lit(p)).alias(name) for name, p in PERCENTILES.items()],
    )


def usage_percentiles_any_range(spark: SparkSession, base_dir: str, month: tuple[dt.date, dt.date] = MARCH) -> DataFrame:
    """Approximate median, 95th and 99th percentile of event quantity per meter, for every span of days in a month."""
    path = new_work_path(spark, "daily-summaries")
    write_daily_summaries(spark, base_dir, path, *month)
    return span_percentiles(spark.read.schema(SUMMARY_SCHEMA).parquet(path), *month)
