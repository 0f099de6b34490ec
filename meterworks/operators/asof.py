"""As-of joins: attach the version of a slowly changing row in force at a time.

The versioned side is first turned into validity intervals
``[valid_from, valid_to)`` with one ``lead`` per key, so the join itself is
an equi-join on the key plus a range condition matching at most one
interval per instant.  No per-event candidate lists are built.  When the
versioned side is small Catalyst broadcasts it after its size check;
otherwise it is a sort-merge join on the key, where AQE splits the
partitions of a hot key on the event side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(
    versions: DataFrame,
    keys: Sequence[str],
    start_col: str,
    prefer_col: str,
    end_col: str = "valid_to",
) -> DataFrame:
    """One interval per (key, start): the row with the highest ``prefer_col``.

    ``end_col`` is the next start of the same key, null for the last one.
    """
    k = list(keys)
    best = Window.partitionBy(*k, start_col).orderBy(F.col(prefer_col).desc())
    kept = versions.withColumn("_r", F.row_number().over(best)).where("_r = 1").drop("_r")
    nxt = Window.partitionBy(*k).orderBy(start_col)
    return kept.withColumn(end_col, F.lead(start_col).over(nxt))


def asof_join(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str = "valid_to",
) -> DataFrame:
    """Left-join each event to the interval of its key containing its time.

    Intervals of one key must not overlap; events without one keep nulls.
    """
    k = list(keys)
    r = intervals
    for c in k:
        r = r.withColumnRenamed(c, f"_r_{c}")
    cond = [events[c] == r[f"_r_{c}"] for c in k]
    cond.append(r[start_col] <= events[time_col])
    cond.append(r[end_col].isNull() | (events[time_col] < r[end_col]))
    joined = events.join(r, cond, "left")
    return joined.drop(*[f"_r_{c}" for c in k])
