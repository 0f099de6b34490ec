"""Samples drawn in proportion to a weight, the same ones on every run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.sources.sinks import materialise


def systematic_draws(rows: DataFrame, group: str, order: Sequence[str], weight: str, draws: int = 100) -> DataFrame:
    """Draw ``draws`` times per group, in proportion to ``weight``.

    The weights of a group lie end to end in the order of ``order``, which
    must be unique within it, and ``draws`` points lie evenly on them, each in
    the middle of its share.  Returns the rows that hold a point, with ``hits``
    (their points) and ``chance`` (how likely the row was to be drawn from a
    random start).  A row of at least one share is always drawn.  Rows whose
    weight is null or not above 0 are never drawn.  Weights are whole numbers or
    decimals, so results are exact.

    A group may hold most rows: they are sorted into ranges over all tasks,
    and only one total per range and group is summed up in one place.
    """
    ranged = materialise(
        rows.where(F.col(weight) > 0).repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "draws"
    )
    whole = Window.partitionBy(group)
    totals = ranged.groupBy(group, "_range").agg(F.sum(weight).alias("_w")).select(
        F.col(group).alias("_group"), F.col("_range").alias("_in"),
        F.coalesce(
            F.sum("_w").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_w").over(whole).alias("_total"),
    )
    within = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("_end", F.sum(weight).over(within)).join(
        totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_in"))
    )
    end = F.col("_before") + F.col("_end")
    return (
        placed.withColumn("hits", _points(end, draws) - _points(end - F.col(weight), draws))
        .withColumn("chance", F.least(F.lit(1.0), draws * F.col(weight).cast("double") / F.col("_total").cast("double")))
        .where("hits > 0")
        .select(*rows.columns, "hits", "chance")
    )


def _points(upto: Column, draws: int) -> Column:
    """How many of the points (k - 0.5) * total / draws lie at or below ``upto``."""
    return F.call_function("div", 2 * draws * upto + F.col("_total"), 2 * F.col("_total"))
