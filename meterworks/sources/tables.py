"""Readers for the input tables, batch and streaming.

A table ``name`` lives at ``<base_dir>/<name>.parquet``; that path may be a
single file or a folder of part files.  Column pruning and filter pushdown
reach the Parquet scan because every reader returns a plain scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterworks.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one input table as a stream of newly arriving Parquet files.

    The stream watches the table's folder.  When the table is a single file
    the stream watches the folder holding it and keeps only that file name.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_single_file(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
        os.path.dirname(path) or "."
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """False when nothing lies at ``path`` or the folder holds no data file yet.

    Any other failure to read it is raised: a storage error is no reason to
    start from an empty table.
    """
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is one Parquet file rather than a folder of parts.

    Uses Spark's own file listing, so it works on any file system Spark
    reads (local, HDFS, object stores).
    """
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path.rstrip("/")))
