"""Writers for output tables.

Outputs are Parquet tables.  A partitioned output is written either whole
(every old partition replaced) or with dynamic partition overwrite, where
only the partitions present in the new data are replaced and all others are
left alone.  Both make a rerun over the same input idempotent.  Tables that
are updated row by row keep what each batch set, and readers take the latest
row of each key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.session import new_work_path


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    replace_all: bool = False,
) -> None:
    """Write ``df`` to ``path``, replacing what an earlier run wrote there.

    With ``partition_by`` and ``replace_all=False`` only the partitions
    present in ``df`` are replaced.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        mode = "static" if replace_all else "dynamic"
        writer = writer.option("partitionOverwriteMode", mode).partitionBy(*partition_by)
    writer.parquet(path)


def write_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of a keyed table that one batch sets, in a folder of their own.

    Rows stored by other batches stay as they are, and a batch that runs
    again replaces only its own, so a stop at any moment loses nothing.
    """
    rows.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_latest(
    spark: SparkSession, path: str, keys: list[str], since: int | None = None, before: int | None = None
) -> DataFrame:
    """A table kept by ``write_changes``: of each key the row that the latest batch set.

    Only batches from ``since`` on and below ``before`` are read.
    """
    stored = spark.read.parquet(path)
    if since is not None:
        stored = stored.where(F.col("batch_id") >= since)
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    columns = [c for c in stored.columns if c != "batch_id"]
    values = F.struct(*[c for c in columns if c not in keys])
    latest = stored.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("_row"))
    return latest.select(*[c if c in keys else F.col(f"_row.{c}") for c in columns])


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared work folder and read it back.

    Later steps see fixed rows, whatever executors are lost meanwhile, and
    the optimiser sees the table's real size.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
