"""Join intervals that overlap, without comparing all intervals of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin(time: Column | str, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000)).cast("bigint")


def overlap_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_span: tuple[str, str], right_span: tuple[str, str],
    bin_seconds: int = 7 * 86_400,
) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose intervals share an instant.

    Spans name the start and end columns; ends are exclusive, and null means
    without end.  Null starts and keys match nothing.  Each interval is
    listed in every time bin it touches and meets only those in the same bin,
    so the rows of one key lie in many tasks.  A pair that shares several
    bins counts in the one where the later of the two starts.
    """
    (a, b), (c, d) = left_span, right_span
    # No pair's later start lies beyond the last start, so endless intervals end there.
    last = F.broadcast(
        left.select(F.col(a).alias("_s")).unionByName(right.select(F.col(c).alias("_s"))).agg(_bin(F.max("_s"), bin_seconds).alias("_last"))
    )

    def listed(rows: DataFrame, start: str, end: str) -> DataFrame:
        first = _bin(start, bin_seconds)
        until = F.greatest(first, F.least(F.coalesce(_bin(end, bin_seconds), F.col("_last")), F.col("_last")))
        return rows.crossJoin(last).withColumn("_bin", F.explode(F.sequence(first, until))).drop("_last")

    renamed = listed(right, c, d).select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[x for x in right.columns if x not in keys], F.col("_bin").alias("_r_bin"))
    later, earlier_end = F.greatest(a, c), F.least(b, d)  # least() skips nulls
    met = [F.col(k) == F.col(f"_r_{k}") for k in keys] + [
        F.col("_bin") == F.col("_r_bin"), F.col("_bin") == _bin(later, bin_seconds), earlier_end.isNull() | (later < earlier_end),
    ]
    return listed(left, a, b).join(renamed, met).drop("_bin", "_r_bin", *[f"_r_{k}" for k in keys])
