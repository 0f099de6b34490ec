"""Merging the accounts of customers who signed up more than once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.plans.accounts import account_identity_groups
from meterworks.session import split_skewed_joins
from meterworks.sources.sinks import materialise, write_table
from meterworks.sources.tables import read_table


def merge_accounts(accounts: DataFrame, remaining: DataFrame) -> DataFrame:
    """Merge ``accounts`` into the ones that ``remaining`` names (``account_id``, ``group_id``).

    The account that remains has the smallest id of its group.  Each other column
    comes from the group's account with the smallest id that has a value
    there.  Parents move to the account that remains of them; an account whose
    parent is merged into it takes that of the next one, and parents that
    exist nowhere stay as they are.  ``merged_ids`` lists the group.
    """
    parents = remaining.select(F.col("account_id").alias("_parent"), F.col("group_id").alias("_parent_group"))
    moved = (
        accounts.join(remaining, "account_id")
        .join(parents, F.col("parent_account_id") == F.col("_parent"), "left")
        .withColumn(
            "parent_account_id",
            F.when(F.col("_parent").isNull(), F.col("parent_account_id"))
            .when(F.col("_parent_group") != F.col("group_id"), F.col("_parent_group")),
        )
    )
    values = [c for c in accounts.columns if c != "account_id"]
    # Folded before the shuffle: the smallest id with a value wins.
    merged = moved.groupBy("group_id").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("account_id"))).alias(c) for c in values],
        F.sort_array(F.collect_list("account_id")).alias("merged_ids"),
    )
    return merged.select(F.col("group_id").alias("account_id"), *values, "merged_ids")


def remaining_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account with the one that remains of its customer's accounts."""
    return materialise(account_identity_groups(spark, base_dir).select("account_id", "group_id"), "remaining")


def merge_duplicate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One account per customer, with the ids of the accounts merged into it."""
    merged = merge_accounts(read_table(spark, base_dir, "accounts"), remaining_accounts(spark, base_dir))
    return merged.select(
        "account_id", "account_name", "email", "plan", "country", "currency", "parent_account_id",
        "credit_limit", "status", "created_at", "merged_ids",
    )


def move_usage(events: DataFrame, remaining: DataFrame) -> DataFrame:
    """The usage feed with merged account ids replaced by the one that remains; all else stays."""
    split_skewed_joins(events.sparkSession)
    moves = remaining.where("account_id != group_id").select(F.col("account_id").alias("_old"), F.col("group_id").alias("_new"))
    return events.join(moves, F.col("account_id") == F.col("_old"), "left").withColumn(
        "account_id", F.coalesce("_new", "account_id")
    ).select(*events.columns)


def write_merged_accounts_and_usage(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write ``accounts.parquet`` and ``meter_events.parquet`` after the merge; a rerun replaces both."""
    remaining = remaining_accounts(spark, base_dir)
    write_table(merge_accounts(read_table(spark, base_dir, "accounts"), remaining), os.path.join(out_dir, "accounts.parquet"))
    write_table(move_usage(read_table(spark, base_dir, "meter_events"), remaining), os.path.join(out_dir, "meter_events.parquet"))
