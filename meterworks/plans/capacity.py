"""Capacity planning: how many events to expect in each region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.plans.ingest import clean_events, with_clean
from meterworks.sources.sinks import materialise

FORECAST_WEEK = "2026-03-22 00:00:00"
WEEKS_BEFORE = 3


def on_weekend(time: Column) -> Column:
    return F.weekday(time) >= 5


def forecast_hourly_load(
    spark: SparkSession, base_dir: str, week_start: str = FORECAST_WEEK, weeks: int = WEEKS_BEFORE
) -> DataFrame:
    """Forecast each region's events per hour for one week, beside what came in.

    An hour's forecast is the region's mean count at that hour of the day,
    over the weekdays (for a weekday) or weekend days of the ``weeks`` before.
    Averaging over many days evens out chance, which repeating last week's
    count would carry on.  Hours without events count as zero.
    """
    start = F.lit(week_start).cast("timestamp")
    end = start + F.expr("INTERVAL 7 DAYS")
    counted = materialise(
        clean_events(spark, base_dir).where(F.col("event_time") < end)
        .groupBy("region", F.date_trunc("hour", "event_time").alias("hour_start")).agg(F.count(F.lit(1)).alias("events")),
        "hourly-load",
    )
    earlier = counted.where(F.col("hour_start") < start)
    means = (
        earlier.where(F.col("hour_start") >= start - F.make_dt_interval(F.lit(7 * weeks)))
        .groupBy(F.col("region").alias("_region"), F.hour("hour_start").alias("_hour"), on_weekend(F.col("hour_start")).alias("_weekend"))
        .agg((F.sum("events") / F.when(F.col("_weekend"), 2 * weeks).otherwise(5 * weeks)).alias("_mean"))
    )
    hours = F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    asked = earlier.select("region").distinct().withColumn("hour_start", F.explode(hours))
    came = counted.select(F.col("region").alias("_in"), F.col("hour_start").alias("_at"), "events")
    return (
        asked.join(
            means,
            F.col("region").eqNullSafe(F.col("_region")) & (F.hour("hour_start") == F.col("_hour"))
            & (on_weekend(F.col("hour_start")) == F.col("_weekend")),
            "left",
        )
        .join(came, F.col("region").eqNullSafe(F.col("_in")) & (F.col("hour_start") == F.col("_at")), "left")
        .select(
            "region", "hour_start",
            F.coalesce("_mean", F.lit(0.0)).alias("forecast"), F.coalesce("events", F.lit(0)).cast("bigint").alias("actual"),
        )
    )


FORECAST_HOURLY_LOAD_SQL = with_clean("""
, counted AS (
  SELECT region, date_trunc('hour', event_time) AS t, count(*) AS n FROM clean GROUP BY ALL
), earlier AS (
  SELECT *, isodow(t) >= 6 AS weekend FROM counted WHERE t < TIMESTAMPTZ '2026-03-22 00:00:00+00'
), means AS (
  SELECT region, hour(t) AS h, weekend, sum(n) / CASE WHEN weekend THEN 6.0 ELSE 15.0 END AS mean
  FROM earlier WHERE t >= TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY region, hour(t), weekend
), asked AS (
  SELECT region, unnest(generate_series(TIMESTAMPTZ '2026-03-22 00:00:00+00', TIMESTAMPTZ '2026-03-28 23:00:00+00', INTERVAL 1 HOUR)) AS t
  FROM (SELECT DISTINCT region FROM earlier)
)
SELECT a.region, a.t AS hour_start, CAST(coalesce(m.mean, 0) AS DOUBLE) AS forecast, coalesce(c.n, 0) AS actual
FROM asked a
LEFT JOIN means m ON m.region IS NOT DISTINCT FROM a.region AND m.h = hour(a.t) AND m.weekend = (isodow(a.t) >= 6)
LEFT JOIN counted c ON c.region IS NOT DISTINCT FROM a.region AND c.t = a.t
""")
