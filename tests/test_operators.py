"""Operators on small hand-made rows, checked against brute force in Python."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from meterworks.operators.asof import asof_join, validity_intervals
from meterworks.operators.graph import connected_components, link_components, parent_chains
from meterworks.operators.timeline import band_counts, neighbours, running_total

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id bigint, account_id bigint, t timestamp, q decimal(18,6)")


def _random_rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot account plus a few small ones; whole-second times so ties occur.
        acct = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)
        t = T0 + dt.timedelta(seconds=rnd.randint(0, 600))
        rows.append((i, acct, t, Decimal(rnd.randint(-5, 50))))
    return rows


def test_running_total_matches_sorted_prefix_sums(spark):
    rows = _random_rows()
    df = _events(spark, rows).repartition(5)
    out = running_total(df, ["account_id"], "t", ["event_id"], "q", "run", "seq", bucket_seconds=30).collect()
    got = {r["event_id"]: (r["run"], r["seq"]) for r in out}
    want = {}
    for acct in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == acct), key=lambda r: (r[2], r[0]))
        total = Decimal(0)
        for pos, r in enumerate(mine, 1):
            total += r[3]
            want[r[0]] = (total, pos)
    assert got == want


def test_neighbours_match_sorted_order(spark):
    rows = _random_rows(seed=3)
    df = _events(spark, rows).repartition(4)
    out = {r["event_id"]: r for r in neighbours(df, ["account_id"], "t", "event_id", bucket_seconds=20).collect()}
    for acct in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == acct), key=lambda r: (r[2], r[0]))
        for i, r in enumerate(mine):
            prev_id = mine[i - 1][0] if i else None
            next_id = mine[i + 1][0] if i + 1 < len(mine) else None
            assert out[r[0]]["prev_event_id"] == prev_id
            assert out[r[0]]["next_event_id"] == next_id


def test_band_counts_match_pairwise_count(spark):
    rows = _random_rows(seed=11, n=300)
    df = _events(spark, rows).repartition(3)
    out = {r["event_id"]: r["in_band"] for r in band_counts(df, ["account_id"], "t", "event_id", 60, bucket_seconds=45).collect()}
    for a in rows:
        expect = sum(1 for b in rows if b[1] == a[1] and abs((b[2] - a[2]).total_seconds()) <= 60)
        assert out[a[0]] == expect


def test_band_counts_bounds_are_inclusive(spark):
    rows = [(1, 9, T0, Decimal(1)), (2, 9, T0 + dt.timedelta(seconds=60), Decimal(1)),
            (3, 9, T0 + dt.timedelta(seconds=121), Decimal(1))]
    out = {r["event_id"]: r["in_band"] for r in band_counts(_events(spark, rows), ["account_id"], "t", "event_id", 60).collect()}
    assert out == {1: 2, 2: 2, 3: 1}


def test_asof_join_takes_latest_start_and_highest_id_on_ties(spark):
    prices = spark.createDataFrame(
        [(1, "m", T0, Decimal("1.0")), (2, "m", T0 + dt.timedelta(hours=1), Decimal("2.0")),
         (3, "m", T0 + dt.timedelta(hours=1), Decimal("3.0"))],
        "price_id bigint, meter string, start timestamp, p decimal(18,6)",
    )
    events = spark.createDataFrame(
        [(10, "m", T0 - dt.timedelta(seconds=1)), (11, "m", T0), (12, "m", T0 + dt.timedelta(hours=1)),
         (13, "x", T0)],
        "event_id bigint, meter string, t timestamp",
    )
    iv = validity_intervals(prices, ["meter"], "start", "price_id")
    got = {r["event_id"]: r["price_id"] for r in asof_join(events, iv, ["meter"], "t", "start").collect()}
    assert got == {10: None, 11: 1, 12: 3, 13: None}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(2)
    members = [(node, f"k{rnd.randint(0, 40)}") for node in range(120) for _ in range(rnd.randint(0, 2))]
    df = spark.createDataFrame(members, "node bigint, key string")
    got = {r["node"]: r["component"] for r in connected_components(df, "node", "key").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for node, key in members:
        by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    linked = {n for ns in by_key.values() if len(set(ns)) > 1 for n in ns}
    comp = {}
    for n in linked:
        comp.setdefault(find(n), []).append(n)
    want = {n: min(ns) for ns in comp.values() for n in ns}
    assert got == want


def test_parent_chains_stop_at_missing_parent_and_cycles(spark):
    nodes = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 7), (7, 5), (8, 8)],
        "id bigint, parent bigint",
    )
    got = {r["id"]: list(r["chain"]) for r in parent_chains(nodes, "id", "parent").collect()}
    assert got == {
        1: [1], 2: [2, 1], 3: [3, 2, 1], 4: [4],
        5: [5, 6, 7], 6: [6, 7, 5], 7: [7, 5, 6], 8: [8],
    }


def test_descending_ranks_match_sorted_ranks(spark):
    from meterworks.operators.ranking import descending_ranks

    rnd = random.Random(4)
    rows = []
    for i in range(600):
        group = rnd.choice([1, 1, 1, 2, None])
        value = None if rnd.random() < 0.05 else Decimal(rnd.randint(0, 40))
        rows.append((i, group, value))
    df = spark.createDataFrame(rows, "id bigint, g int, v decimal(18,2)").repartition(5)
    got = {r["id"]: (r["rnk"], r["dense_rnk"], r["group_rows"]) for r in descending_ranks(df, ["g"], "v", buckets=6).collect()}
    assert len(got) == len(rows)
    for i, g, v in rows:
        mine = [r[2] for r in rows if r[1] == g]
        non_null = [x for x in mine if x is not None]
        if v is None:
            rank = 1 + len(non_null)
            dense = 1 + len(set(non_null))
        else:
            rank = 1 + sum(1 for x in non_null if x > v)
            dense = 1 + len({x for x in non_null if x > v})
        assert got[i] == (rank, dense, len(mine))


def test_link_components_follow_a_chain_of_a_thousand_links(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    links = list(zip(order, order[1:])) + [(5000, 5001), (None, 3), (7, 7), (5001, 5000)]
    got = link_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in got} == {n: 0 for n in order} | {5000: 5000, 5001: 5000}
