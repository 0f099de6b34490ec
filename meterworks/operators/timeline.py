"""Ordered-per-key computations that stay parallel when one key is huge.

A window ``partitionBy(account)`` puts each account in one task, and the
hot account holds a tenth of the feed.  These operators cut every key's
timeline into fixed time buckets instead:

* rows are windowed per (key, bucket), which spreads a hot key over as many
  tasks as it has buckets;
* a small per-(key, bucket) summary (one row per non-empty bucket) carries
  what crosses bucket borders: prefix sums, or the last and first row of
  the neighbouring buckets.

The per-key summary window holds one row per non-empty bucket, so its size is
bounded by the time span divided by the bucket width, not by the row count.
Keys must be non-null; the time column must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 60


def time_bucket(time_col: str | Column, seconds: int) -> Column:
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000)).cast("bigint")


def by_bucket(df: DataFrame, keys: list[str], time_col: str, seconds: int) -> DataFrame:
    """Add ``_bkt`` and deal the rows by key and bucket.

    Rows that come from a join on the key lie by key alone; windows would
    reuse that and leave a hot key in one task.
    """
    return df.withColumn("_bkt", time_bucket(time_col, seconds)).repartition(*keys, "_bkt")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str],
    value_col: str,
    total_name: str = "running_total",
    seq_name: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    result_type: str | None = None,
) -> DataFrame:
    """Add the running sum of ``value_col`` per key in (time, *tiebreak) order.

    With ``seq_name`` also add the 1-based position in that order.  Order
    columns must make the order total, or equal rows get arbitrary ranks.
    """
    k = list(keys)
    order = [F.col(time_col).asc(), *[F.col(c).asc() for c in tiebreak]]
    b = by_bucket(df, k, time_col, bucket_seconds)

    per_bucket = b.groupBy(*k, "_bkt").agg(F.sum(value_col).alias("_bs"), F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*k).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *k, "_bkt",
        F.sum("_bs").over(before).alias("_off_s"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
    )

    inside = Window.partitionBy(*k, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_in_s", F.sum(value_col).over(inside))
    if seq_name:
        b = b.withColumn("_in_n", F.row_number().over(Window.partitionBy(*k, "_bkt").orderBy(*order)))
    joined = b.join(offsets, k + ["_bkt"])
    total = F.when(F.col("_off_s").isNull(), F.col("_in_s")).otherwise(F.col("_off_s") + F.col("_in_s"))
    if result_type:
        total = total.cast(result_type)
    out = joined.withColumn(total_name, total)
    if seq_name:
        out = out.withColumn(seq_name, (F.col("_off_n") + F.col("_in_n")).cast("bigint"))
    return out.drop("_bkt", "_bs", "_bn", "_off_s", "_off_n", "_in_s", "_in_n")


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add the previous and next row (id and time) per key in (time, id) order.

    Adds ``prev_<id>``, ``prev_<time>``, ``next_<id>``, ``next_<time>``.
    """
    k = list(keys)
    order = [F.col(time_col).asc(), F.col(id_col).asc()]
    b = by_bucket(df, k, time_col, bucket_seconds)
    w = Window.partitionBy(*k, "_bkt").orderBy(*order)
    b = (
        b.withColumn("_p_id", F.lag(id_col).over(w))
        .withColumn("_p_t", F.lag(time_col).over(w))
        .withColumn("_n_id", F.lead(id_col).over(w))
        .withColumn("_n_t", F.lead(time_col).over(w))
    )
    edges = b.groupBy(*k, "_bkt").agg(
        F.min(F.struct(time_col, id_col)).alias("_first"),
        F.max(F.struct(time_col, id_col)).alias("_last"),
    )
    wk = Window.partitionBy(*k).orderBy("_bkt")
    edges = edges.select(
        *k, "_bkt",
        F.lag("_last").over(wk).alias("_prev_last"),
        F.lead("_first").over(wk).alias("_next_first"),
    )
    out = b.join(edges, k + ["_bkt"])
    return out.select(
        *df.columns,
        F.coalesce("_p_id", F.col("_prev_last")[id_col]).alias(f"prev_{id_col}"),
        F.coalesce("_p_t", F.col("_prev_last")[time_col]).alias(f"prev_{time_col}"),
        F.coalesce("_n_id", F.col("_next_first")[id_col]).alias(f"next_{id_col}"),
        F.coalesce("_n_t", F.col("_next_first")[time_col]).alias(f"next_{time_col}"),
    )


def band_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    seconds: int,
    out_col: str = "in_band",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per row, count the rows of the same key with time within +-``seconds``.

    Returns ``keys``, ``time_col``, ``id_col`` and ``out_col``; the row
    itself is counted.  No pairs are formed: each row becomes three timeline
    entries in one pass, itself (weight 1) and two probes (weight 0) at
    t - seconds and t + seconds.  A running count of real rows read at a
    probe gives the number of rows up to it.  The probe at t + s sorts after
    real rows at the same instant (bound included), the one at t - s before
    them (so rows at exactly t - s stay inside the band).  ``id_col`` must
    be unique.
    """
    k = list(keys)
    span = F.expr(f"INTERVAL {int(seconds)} SECONDS")
    t = F.col(time_col)
    entries = F.array(
        F.struct(t.alias("_t"), F.lit(0).alias("_kind"), F.lit(1).alias("_w")),
        F.struct((t + span).alias("_t"), F.lit(1).alias("_kind"), F.lit(0).alias("_w")),
        F.struct((t - span).alias("_t"), F.lit(-1).alias("_kind"), F.lit(0).alias("_w")),
    )
    timeline = df.select(*k, time_col, id_col, F.explode(entries).alias("_e")).select(
        *k, time_col, id_col, "_e._t", "_e._kind", "_e._w"
    )
    counted = running_total(
        timeline, k, "_t", ["_kind", id_col], "_w", total_name="_upto", bucket_seconds=bucket_seconds
    )
    return counted.groupBy(*k, time_col, id_col).agg(
        (
            F.coalesce(F.max(F.when(F.col("_kind") == 1, F.col("_upto"))), F.lit(0))
            - F.coalesce(F.max(F.when(F.col("_kind") == -1, F.col("_upto"))), F.lit(0))
        ).cast("bigint").alias(out_col)
    )
