"""Reconciliation, audit samples, percentiles of any span, merged accounts."""

import datetime as dt
import math
import os
import shutil
import statistics
import tempfile
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows, norm
from meterworks.operators.sampling import systematic_draws
from meterworks.plans import accounts, assurance, billing, cleanup, ingest, tiers
from meterworks.sources.tables import read_table


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="meterworks-test-")
    yield path
    shutil.rmtree(path)


@pytest.mark.parametrize("draws", [1, 7, 100])
def test_draws_equal_a_plain_walk_along_the_weights(spark, draws):
    rows = [("a", k, (k * 37) % 101) for k in range(3000)] + [("b", k, 5) for k in range(10)]
    rows += [("c", 1, 3), ("d", 1, 0), ("d", 2, None), ("d", 3, -4), (None, 1, 2), (None, 2, 6)]
    df = spark.createDataFrame(rows, "g string, k int, w bigint").repartition(7)
    want = []
    for group in {r[0] for r in rows}:
        held = sorted(r[1:] for r in rows if r[0] == group and (r[2] or 0) > 0)
        total, start = sum(w for _, w in held), 0
        points = [Fraction(2 * n - 1, 2 * draws) * total for n in range(1, draws + 1)]
        for k, w in held:
            hits = sum(start < p <= start + w for p in points)
            if hits:
                want.append((group, k, w, hits, min(1.0, draws * w / total)))
            start += w
    assert_same_rows(systematic_draws(df, "g", ["k"], "w", draws).collect(), want)


def test_every_feed_row_has_one_outcome(spark):
    base = data_dir("odd")
    rows = assurance.reconcile_usage_billing(spark, base).collect()
    feed = read_table(spark, base, "meter_events")
    count = defaultdict(int)
    for r in rows:
        count[r["outcome"]] += r["rows"]
    assert sum(count.values()) == feed.count()
    assert sum(count.values()) - count["redelivery"] == feed.select("event_id").distinct().count()
    billed = billing.bill_usage_monthly(spark, base).agg(F.sum("events"), F.sum("unpriced_events")).first()
    assert (count["billed"] + count["unpriced"], count["unpriced"]) == tuple(billed)


def test_suspect_usage_does_not_depend_on_the_unit(spark, scratch):
    # Made-up input: the same feed with one meter in thousandths and one wrong quantity.
    base = data_dir("sf0.001")
    wrong = ingest.clean_events(spark, base).where("meter = 'build_minutes' AND quantity > 0").agg(F.min("event_id")).first()[0]
    scores = []
    for name, unit in (("whole", 1), ("thousandths", 1000)):
        folder = os.path.join(scratch, name)
        os.makedirs(folder)
        for table in ("accounts", "price_book"):
            shutil.copy(os.path.join(base, f"{table}.parquet"), folder)
        quantity = F.when(F.col("event_id") == wrong, 9_000_000).otherwise(F.col("quantity")) * F.lit(unit)
        read_table(spark, base, "meter_events").withColumn("quantity", quantity.cast("decimal(18,6)")).write.parquet(
            os.path.join(folder, "meter_events.parquet")
        )
        for _ in range(2):
            assurance.write_held_usage(spark, folder, os.path.join(folder, "held"))
        held = spark.read.parquet(os.path.join(folder, "held")).collect()
        scores.append({r["event_id"]: round(r["score"], 6) for r in held})
    assert scores[0] == scores[1] and scores[0][wrong] > 5


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_span_percentiles_keep_their_rank_error(spark, folder):
    base = data_dir(folder)
    values = defaultdict(list)
    for r in ingest.clean_events(spark, base).select("meter", "event_date", F.col("quantity").cast("double").alias("q")).collect():
        values[r["meter"], r["event_date"]].append(r["q"])
    rows = {(r["meter"], r["from_date"], r["to_date"]): r for r in tiers.usage_percentiles_any_range(spark, base).collect()}
    days = [dt.date(2026, 3, d) for d in range(1, 32)]
    spans = 0
    for meter in {m for m, _ in values}:
        for i, first in enumerate(days):
            seen = []
            for last in days[i:]:
                seen = sorted(seen + values.get((meter, last), []))
                row, n = rows.get((meter, first, last)), len(seen)
                assert (row is None) == (n == 0)
                if not n:
                    continue
                spans += 1
                assert row["events"] == n and row["p50"] <= row["p95"] <= row["p99"]
                for name, p in (("p50", Fraction(1, 2)), ("p95", Fraction(95, 100)), ("p99", Fraction(99, 100))):
                    low, high, rank = bisect_left(seen, row[name]) + 1, bisect_right(seen, row[name]), math.ceil(p * n)
                    assert low <= high, "not one of the quantities"
                    assert low - n / 100 <= rank <= high + n / 100
    assert spans == len(rows)


def test_a_new_day_leaves_other_summaries_alone(spark, scratch):
    base, path = data_dir("sf0.001"), os.path.join(scratch, "summaries")

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    tiers.write_daily_summaries(spark, base, path, dt.date(2026, 3, 2), dt.date(2026, 3, 4))
    before = files()
    tiers.write_daily_summaries(spark, base, path, dt.date(2026, 3, 5), dt.date(2026, 3, 5))
    assert before < files()
    assert {f.split("event_date=")[1][:10] for f in files() - before} == {"2026-03-05"}


def test_merged_accounts_equal_a_plain_merge(spark):
    base = data_dir("odd")
    rows = {r["account_id"]: r.asDict() for r in read_table(spark, base, "accounts").collect()}
    group = {r["account_id"]: r["group_id"] for r in accounts.account_identity_groups(spark, base).collect()}
    want = defaultdict(lambda: defaultdict(lambda: None, merged_ids=[]))
    for account in sorted(rows):
        row, kept = rows[account], want[group[account]]
        kept["merged_ids"].append(account)
        parent = row["parent_account_id"]
        if parent in rows:
            row["parent_account_id"] = None if group[parent] == group[account] else group[parent]
        for name, value in row.items():
            if kept[name] is None:
                kept[name] = value
    got = cleanup.merge_duplicate_accounts(spark, base).collect()
    assert len(got) == len(want) < len(rows)
    for r in got:
        assert {k: norm(v) for k, v in r.asDict().items()} == {k: norm(v) for k, v in want[r["account_id"]].items()}


def test_usage_moves_to_the_remaining_account(spark, scratch):
    base = data_dir("odd")
    for _ in range(2):
        cleanup.write_merged_accounts_and_usage(spark, base, scratch)
    group = {r["account_id"]: r["group_id"] for r in accounts.account_identity_groups(spark, base).collect()}
    columns = ["event_id", "account_id", "ingested_at", "quantity", "payload"]
    before = read_table(spark, base, "meter_events").select(*columns).collect()
    after = read_table(spark, scratch, "meter_events").select(*columns).collect()
    assert any(group.get(r["account_id"], r["account_id"]) != r["account_id"] for r in before)
    assert_same_rows(after, [(r[0], group.get(r[1], r[1]), *r[2:]) for r in before])
    merged = spark.read.parquet(os.path.join(scratch, "accounts.parquet"))
    assert sorted(i for r in merged.collect() for i in r["merged_ids"]) == sorted(group)
