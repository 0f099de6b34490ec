"""Masking of contact data for sharing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.functions.text import norm_lower


def masked_email(c: str | Column) -> Column:
    """First character of the local part, '***@', then the domain (none without an '@')."""
    e = norm_lower(c)
    local = F.substring_index(e, "@", 1)
    domain = F.when(F.contains(e, F.lit("@")), F.substring_index(e, "@", -1)).otherwise("")
    return F.concat(F.substring(local, 1, 1), F.lit("***@"), domain)


def email_key(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the normalised email; equal for case/padding variants."""
    return F.sha2(norm_lower(c), 256)
