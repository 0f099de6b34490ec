"""Bounds for approximate queries and brute-force checks for queries without SQL."""

import hashlib
import json
import math
import os
import unicodedata

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from meterworks.plans import accounts, usage
from meterworks.plans.ingest import with_clean

SF = "sf0.01"


def test_approx_distinct_accounts_within_bound(spark, duck_factory):
    base = data_dir(SF)
    got = {(r["event_date"], r["meter"]): (r["approx_accounts"], r["events"])
           for r in usage.approx_distinct_accounts(spark, base).collect()}
    exact = duck_factory(base).execute(with_clean(
        "SELECT event_date, meter, count(DISTINCT account_id), count(*) FROM clean GROUP BY ALL"
    )).fetchall()
    assert len(got) == len(exact)
    for d, m, n, events in exact:
        approx, ev = got[(d, m)]
        assert ev == events
        if n < 100:
            assert approx == n
        assert abs(approx - n) <= 0.1 * n


def test_approx_quantity_percentiles_rank_error(spark, duck_factory):
    base = data_dir(SF)
    got = usage.approx_quantity_percentiles(spark, base).collect()
    values = duck_factory(base).execute(with_clean(
        "SELECT meter, event_date, list(CAST(quantity AS DOUBLE) ORDER BY quantity) FROM clean GROUP BY ALL"
    )).fetchall()
    by_group = {(m, d): v for m, d, v in values}
    for r in got:
        vals = by_group[(r["meter"], r["event_date"])]
        n = len(vals)
        assert r["events"] == n
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            target = math.ceil(p * n)
            v = r[name]
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, duck_factory):
    base = data_dir(SF)
    got = {r["account_id"]: r for r in usage.heavy_hitter_accounts(spark, base).collect()}
    counts = duck_factory(base).execute(
        "SELECT account_id, count(*) FROM meter_events WHERE account_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    total = sum(c for _, c in counts)
    for acct, c in counts:
        if c >= 0.01 * total:
            assert acct in got
        if acct in got:
            assert c >= 0.005 * total
            assert abs(got[acct]["approx_rows"] - c) <= 0.001 * total
            assert got[acct]["share"] == pytest.approx(got[acct]["approx_rows"] / total)


def test_mask_account_emails(spark):
    base = data_dir(SF)
    rows = {r["account_id"]: r for r in accounts.mask_account_emails(spark, base).collect()}
    src = pq.read_table(os.path.join(base, "accounts.parquet")).to_pylist()
    for a in src:
        r = rows[a["account_id"]]
        if a["email"] is None:
            assert r["masked_email"] is None and r["email_key"] is None
            continue
        e = a["email"].strip(" \t\n\r").lower()
        local, domain = e.split("@", 1)[0], e.rsplit("@", 1)[1]
        assert r["masked_email"] == local[:1] + "***@" + domain
        assert r["email_key"] == hashlib.sha256(e.encode("utf-8")).hexdigest()
        assert r["account_name"] == unicodedata.normalize("NFC", a["account_name"].strip(" \t\n\r"))


def test_identity_groups_law_and_links(spark):
    base = data_dir("odd")
    rows = {r["account_id"]: r for r in accounts.account_identity_groups(spark, base).collect()}
    src = pq.read_table(os.path.join(base, "accounts.parquet")).to_pylist()
    assert len(rows) == len(src)

    def name_key(s):
        s = unicodedata.normalize("NFC", s.strip()).casefold()
        return " ".join(unicodedata.normalize("NFC", s).split())

    by_email, by_name = {}, {}
    for a in src:
        if a["email"] is not None:
            by_email.setdefault(a["email"].strip(" \t\n\r").lower(), []).append(a["account_id"])
        c = a["country"].strip(" \t\n\r").upper() if a["country"] is not None else None
        n = name_key(a["account_name"])
        if n and c:
            by_name.setdefault((n, c), []).append(a["account_id"])
    for ids in list(by_email.values()) + list(by_name.values()):
        assert len({rows[i]["group_id"] for i in ids}) == 1
    sizes = {}
    for r in rows.values():
        sizes[r["group_id"]] = sizes.get(r["group_id"], 0) + 1
    for r in rows.values():
        assert r["group_size"] == sizes[r["group_id"]]
        assert r["group_id"] <= r["account_id"]


@pytest.mark.parametrize("share", [0.005, 0.02])
def test_heavy_hitters_other_shares(spark, duck_factory, share):
    base = data_dir(SF)
    got = {r["account_id"] for r in usage.heavy_hitter_accounts(spark, base, share=share).collect()}
    counts = duck_factory(base).execute(
        "SELECT account_id, count(*) FROM meter_events WHERE account_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    total = sum(c for _, c in counts)
    assert got == {a for a, c in counts if c >= share * total}
