"""Document lengths in flat token files that have no index.

A token file is one long row of ids in which every document ends with a
separator id.  Blocks of it are read and searched independently, so one
large file keeps the whole cluster busy.  A document that crosses blocks is
stitched by a prefix scan: each block only needs to know how many documents
ended before it, and where the last one did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.sources.sinks import materialise


def search_blocks(separator: int, id_bytes: int, block_bytes: int):
    """Positions just after each separator, in ids from the file's start."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, block in zip(batch["file"], batch["block"]):
                system, path = fs.FileSystem.from_uri(file)
                with system.open_input_file(path) as f:
                    data = f.read_at(min(block_bytes, f.size() - block * block_bytes), block * block_bytes)
                ids = np.frombuffer(data, f"<u{id_bytes}", len(data) // id_bytes)
                ends = np.flatnonzero(ids == separator) + 1 + block * (block_bytes // id_bytes)
                yield pd.DataFrame({"file": [file], "block": [block], "ids": [len(ids)], "ends": [ends]})

    return search


def count_document_tokens(
    files: DataFrame, separator: int, id_bytes: int = 2, block_bytes: int = 8 << 20
) -> DataFrame:
    """Find the documents of token files and count their ids.

    ``files`` has ``file`` (a URI that executors can open) and ``bytes``.
    Returns one row a document: ``file``, ``number`` (from 0), ``start`` and
    ``n_tokens``, the separator not counted.  Ids after a file's last
    separator are a last document without one; an empty file has none.  Odd
    bytes at a file's end, less than an id, are ignored.
    """
    blocks = (
        files.distinct().where(F.col("bytes") > 0)
        .select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("bytes") - 1) / block_bytes))).alias("block"))
        .repartition("file", "block")
    )
    found = materialise(
        blocks.mapInPandas(
            search_blocks(separator, id_bytes, block_bytes), "file string, block long, ids long, ends array<long>"
        ),
        "separators",
    )
    in_file = Window.partitionBy("file").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select("file", "block", "ids", F.size("ends").alias("n"), F.element_at(F.concat(F.array(F.lit(None).cast("long")), "ends"), -1).alias("end")).select(
        "file", "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("end").over(earlier), F.lit(0)).alias("from"),
        F.when(F.lead("block").over(in_file).isNull(), F.sum("ids").over(in_file)).alias("length"),
    )
    # The last block also closes what follows the last separator.
    rest = F.when(
        F.col("length") > F.coalesce(F.array_max("ends"), F.col("from")), F.array(F.col("length") + 1)
    ).otherwise(F.array().cast("array<long>"))
    stitched = found.join(scanned, ["file", "block"]).withColumn("all", F.concat("ends", rest))
    return stitched.select("file", "before", F.concat(F.array("from"), "all").alias("starts"), F.posexplode("all").alias("nth", "end")).select(
        "file", (F.col("before") + F.col("nth")).alias("number"),
        F.get("starts", F.col("nth")).alias("start"),
        (F.col("end") - F.get("starts", F.col("nth")) - 1).alias("n_tokens"),
    )
