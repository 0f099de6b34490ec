"""Exact rank and dense rank within large groups, without a per-group sort.

A window ``partitionBy(group).orderBy(value)`` sorts each group in one task;
a nation or brand at large scale holds far too many rows for that.  Here:

1. rows are counted per distinct (group, value), folding ties map-side;
2. each group's values are cut into about ``buckets`` slices at approximate
   quantile split points, and slices are counted (rows and distinct values);
3. a prefix over the slices of a group (at most ``buckets`` + 1 rows) gives
   the rows and distinct values ranked above each slice;
4. inside one slice, a window over its distinct values adds the rest.

The result is joined back to the rows on (group, value).  Nulls rank after
every value, as ``ORDER BY value DESC NULLS LAST`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null; keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def descending_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str = "rnk",
    dense_col: str = "dense_rnk",
    size_col: str = "group_rows",
    buckets: int = 100,
) -> DataFrame:
    """Add rank (with gaps), dense rank and group size, by value descending."""
    g = list(group_cols)
    v = F.col(value_col)
    counts = df.groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_c"))
    fractions = [i / buckets for i in range(1, buckets)]
    splits = df.groupBy(*g).agg(
        F.percentile_approx(v, fractions, 10 * buckets).alias("_splits"),
        F.count(F.lit(1)).alias(size_col),
    )
    # Slice 0 holds the largest values; equal values always share a slice.
    sliced = _join_null_safe(counts, splits, g).withColumn(
        "_slice",
        F.when(v.isNull(), F.lit(buckets)).otherwise(F.size(F.filter(F.col("_splits"), lambda s: s > v))),
    )
    per_slice = sliced.groupBy(*g, "_slice").agg(F.sum("_c").alias("_sc"), F.count(F.lit(1)).alias("_sd"))
    above = Window.partitionBy(*g).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *g, "_slice",
        F.coalesce(F.sum("_sc").over(above), F.lit(0)).alias("_rows_above"),
        F.coalesce(F.sum("_sd").over(above), F.lit(0)).alias("_distinct_above"),
    )
    inside = Window.partitionBy(*g, "_slice").orderBy(v.desc_nulls_last())
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    ranked = _join_null_safe(sliced, offsets, g + ["_slice"]).select(
        *g, value_col, size_col,
        (1 + F.col("_rows_above") + F.coalesce(F.sum("_c").over(before), F.lit(0))).cast("int").alias(rank_col),
        (F.col("_distinct_above") + F.row_number().over(inside)).cast("int").alias(dense_col),
    )
    # Null groups and values cannot be matched by an equi-join; null-safe
    # equality keeps them.
    cond = [df[c].eqNullSafe(ranked[c]) for c in g] + [df[value_col].eqNullSafe(ranked[value_col])]
    return df.join(ranked, cond).select(
        df["*"], ranked[rank_col], ranked[dense_col], ranked[size_col]
    )
