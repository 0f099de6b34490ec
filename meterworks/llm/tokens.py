"""Token ids of texts under a byte-level BPE vocabulary.

Ids travel as bytes, four per id, little endian: compact in Arrow batches
and in shuffles, and cut into pieces by Spark's own ``substring``.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k"
# How this vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
# tiktoken's pattern search runs out of stack on white space much longer than this.
LONG_SPACE = 50_000
#: Texts that a Python worker gets at once, in jobs that set it; whole texts add up.
TEXTS_PER_BATCH = "500"


class TextIds:
    """Ids of texts, as bytes, from the vocabulary files in ``folder``.

    With ``special``, the end-of-text mark written in a text is one id of its
    own; otherwise it is encoded like any other characters.  Texts with very
    long white space go to the slower tokenizers library, which has the same
    vocabulary and no such limit.
    """

    def __init__(self, folder: str, special: bool = False):
        self.path, self.special, self.slow = os.path.join(folder, VOCABULARY), special, None
        with open(f"{self.path}.tiktoken", "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        self.allowed = "all" if special else set()
        self.long_space = re.compile(r"\s{%d}" % LONG_SPACE)

    def encode(self, text: str) -> bytes:
        if len(text) > LONG_SPACE and self.long_space.search(text):
            return np.array(self.tokenizer().encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.bpe.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=()).astype("<u4").tobytes()

    def tokenizer(self) -> Tokenizer:
        if self.slow is None:
            self.slow = Tokenizer.from_file(f"{self.path}.json")
            self.slow.encode_special_tokens = not self.special
        return self.slow


def ship_vocabulary(spark: SparkSession, tokenizer_dir: str | None = None) -> None:
    """Hand the vocabulary files to the executors, where ``SparkFiles`` has them in its folder."""
    for kind in ("tiktoken", "json"):
        spark.sparkContext.addFile(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f"{VOCABULARY}.{kind}"))


def token_bytes(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Ids of ``text``, four bytes each; null and empty texts have none.

    An end-of-text mark written in a text gets its special id.
    ``tokenizer_dir`` holds the vocabulary files and defaults to the
    environment's ``TOKENIZER_DIR``.
    """
    ship_vocabulary(SparkSession.getActiveSession(), tokenizer_dir)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TextIds(SparkFiles.getRootDirectory(), special=True)
        for texts in batches:
            yield pd.Series([encoder.encode(t) if t else b"" for t in texts], dtype=object)

    return ids(text)
