"""Privacy erasure: personal data of deleted accounts leaves every table.

Rows stay, so counts, invoices and the merged accounts don't change; only
names, addresses and request payloads go.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.plans.accounts import LAST_CHANGE_ORDER_SQL, deleted_accounts
from meterworks.sources.sinks import write_table
from meterworks.sources.tables import read_table

# What replaces each personal column: names become empty, the rest null.
PERSONAL = {
    "accounts": {"account_name": "", "email": None},
    "account_changes": {"account_name": "", "email": None},
    "meter_events": {"payload": None},
}


def holds_personal_data(table: str) -> Column:
    """Whether a row of ``table`` has anything left to erase."""
    held = F.lit(False)
    for name, empty in PERSONAL[table].items():
        held = held | (F.col(name).isNotNull() if empty is None else F.coalesce(F.col(name) != empty, F.lit(False)))
    return held


def erase_deleted_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log of the erasure: each deleted account and its rows with personal data, by table."""
    log = deleted_accounts(read_table(spark, base_dir, "account_changes"))
    for table, name in (("accounts", "account_rows"), ("account_changes", "change_rows"), ("meter_events", "event_rows")):
        held = read_table(spark, base_dir, table).where(holds_personal_data(table))
        log = log.join(held.groupBy("account_id").agg(F.count(F.lit(1)).alias(name)), "account_id", "left")
    return log.na.fill(0, ["account_rows", "change_rows", "event_rows"])


def write_erased_tables(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the three tables to ``out_dir``, without the personal data of deleted accounts.

    ``out_dir`` must not be ``base_dir``: a table can't be replaced while it is read.
    """
    deleted = deleted_accounts(read_table(spark, base_dir, "account_changes")).select(F.col("account_id").alias("_deleted"))
    for table, columns in PERSONAL.items():
        rows = read_table(spark, base_dir, table)
        gone = F.col("_deleted").isNotNull()
        erased = {
            name: F.when(gone & F.col(name).isNotNull(), F.lit(empty)).otherwise(F.col(name)) for name, empty in columns.items()
        }
        marked = rows.join(deleted, rows["account_id"] == deleted["_deleted"], "left")
        write_table(marked.withColumns(erased).select(*rows.columns), os.path.join(out_dir, f"{table}.parquet"))


ERASE_DELETED_ACCOUNTS_SQL = f"""
WITH last AS (
  SELECT * FROM account_changes WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {LAST_CHANGE_ORDER_SQL}) = 1
)
SELECT account_id, changed_at AS deleted_at,
  (SELECT count(*) FROM accounts a WHERE a.account_id = l.account_id AND (a.account_name <> '' OR a.email IS NOT NULL)) AS account_rows,
  (SELECT count(*) FROM account_changes c WHERE c.account_id = l.account_id AND (c.account_name <> '' OR c.email IS NOT NULL)) AS change_rows,
  (SELECT count(*) FROM meter_events e WHERE e.account_id = l.account_id AND e.payload IS NOT NULL) AS event_rows
FROM last l WHERE op = 'D'
"""
