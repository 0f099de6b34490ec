"""Keep one row per key: the first in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the smallest in ``order``.

    A ``row_number() = 1`` filter, which Spark plans with a partial
    per-partition group limit before the shuffle, so repeated keys are
    already thinned on the map side.  Keys here are ids, never hot.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")
