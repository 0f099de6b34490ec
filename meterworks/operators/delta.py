"""The changes that turn one version of a keyed table into another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_delta(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that differs between two tables with the same columns.

    ``op`` is I, U or D; ``changed`` lists the columns that differ in a U.
    The other columns hold the new values, null for a D.  ``key`` is unique
    and never null in each table; null equals only null.
    """
    columns = [c for c in new.columns if c != key]
    before = old.select(key, F.struct(*columns).alias("_old"))
    both = before.join(new.select(key, F.struct(*columns).alias("_new")), key, "full")
    differs = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]
    kept = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    changed = F.when(kept, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    op = F.when(F.col("_old").isNull(), "I").when(F.col("_new").isNull(), "D").otherwise("U")
    return both.select(key, op.alias("op"), changed.alias("changed"), "_new").where((F.col("op") != "U") | (F.size("changed") > 0)).select(
        key, "op", "changed", *[F.col(f"_new.{c}").alias(c) for c in columns]
    )


def apply_delta(old: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """The table that ``delta`` leads to; applying it again changes nothing."""
    return old.join(delta, key, "left_anti").unionByName(delta.where("op != 'D'").select(*old.columns))
