"""Unicode normalisation, which Spark has no built-in for.

These are vectorised pandas UDFs (Arrow batches, no per-row JVM round trip).
They run only over the account table, never over the event feed.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_INNER_SPACE = re.compile(r"\s+")


def _nfc(s: str | None) -> str | None:
    return None if s is None else unicodedata.normalize("NFC", s)


def _name_key(s: str | None) -> str | None:
    if s is None:
        return None
    folded = unicodedata.normalize("NFC", s.strip()).casefold()
    return _INNER_SPACE.sub(" ", unicodedata.normalize("NFC", folded))


@F.pandas_udf(StringType())
def _nfc_udf(values: pd.Series) -> pd.Series:
    return values.map(_nfc, na_action="ignore")


@F.pandas_udf(StringType())
def _name_key_udf(values: pd.Series) -> pd.Series:
    return values.map(_name_key, na_action="ignore")


def nfc(c: str | Column) -> Column:
    """Unicode NFC form of a string column (composed accents)."""
    return _nfc_udf(F.col(c) if isinstance(c, str) else c)


def name_key(c: str | Column) -> Column:
    """Comparison key for company names.

    Trimmed, NFC, case-folded (so 'STRASSE' and 'straße' agree) and with
    inner runs of white space collapsed to one space.
    """
    return _name_key_udf(F.col(c) if isinstance(c, str) else c)
