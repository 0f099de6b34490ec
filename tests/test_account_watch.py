"""Streams over several arrivals and restarts, overlapping intervals and failure runs, against plain versions."""

import datetime as dt
import os
import random
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from helpers import assert_same_rows
from meterworks.operators.overlap import overlap_join
from meterworks.plans.disputes import failure_strikes
from meterworks.streaming import watch

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job,read,whole", [
    (watch.usage_after_changes_job, lambda s, p: s.read.parquet(p), watch.stream_usage_after_changes),
    (watch.silent_accounts_job, watch.read_silences, watch.stream_silent_accounts),
])
def test_streams_fed_in_parts_equal_one_run(spark, tmp_path, job, read, whole):
    base, work = data_dir("sf0.001"), str(tmp_path / "work")
    feeds = {"meter_events": "ingested_at", "account_changes": "received_at"}
    tables = {name: pq.read_table(os.path.join(base, f"{name}.parquet")) for name in feeds}
    shutil.copy(os.path.join(base, "accounts.parquet"), tmp_path)
    cuts = [T0 + dt.timedelta(days=d) for d in (0, 6, 13, 60)]
    for k, (lo, hi) in enumerate(zip([T0 - dt.timedelta(days=999), *cuts], cuts)):
        for name, time in feeds.items():
            rows = tables[name]
            part = rows.filter(pc.and_(pc.greater_equal(rows[time], lo), pc.less(rows[time], hi)))
            os.makedirs(tmp_path / f"{name}.parquet", exist_ok=True)
            pq.write_table(part, tmp_path / f"{name}.parquet" / f"part-{k}.parquet")
        out = job(spark, str(tmp_path), work)
    job(spark, str(tmp_path), work)  # nothing new: nothing more
    want = whole(spark, base)
    assert want.count() > 0
    assert_same_rows(read(spark, out).select(*want.columns).collect(), want.collect())


def test_silence_is_reported_before_the_next_event_and_only_once(spark, tmp_path):
    # Made-up feed: one account pauses for three days; another account's rows keep the clock going.
    shutil.copy(os.path.join(data_dir("sf0.001"), "accounts.parquet"), tmp_path)
    known = [r[0] for r in spark.read.parquet(str(tmp_path / "accounts.parquet")).select("account_id").limit(2).collect()]
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "meter_events.parquet"))
    sample = raw.where("meter = 'api_requests' and quantity is not null").limit(1).collect()[0].asDict()

    def arrive(*rows):
        made = [dict(sample, event_id=i, account_id=known[a], event_time=t, ingested_at=t) for i, a, t in rows]
        spark.createDataFrame(made, raw.schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "meter_events.parquet"))
        out = watch.silent_accounts_job(spark, str(tmp_path), str(tmp_path / "work"))
        return sorted((r["account_id"], r["last_event_id"]) for r in watch.read_silences(spark, out).collect())

    hour = lambda h: T0 + dt.timedelta(hours=h)
    assert arrive((1, 0, hour(0)), (2, 0, hour(0)), (3, 1, hour(20))) == []
    assert arrive((4, 1, hour(30))) == [(known[0], 2)]
    assert arrive((5, 0, hour(72)), (6, 1, hour(40))) == sorted([(known[0], 2), (known[1], 6)])


def test_overlapping_intervals_equal_brute_force(spark):
    rng = random.Random(1)
    day = lambda d: None if d is None else T0 + dt.timedelta(days=d)

    def spans(n):
        rows = []
        for k in range(n):
            start = rng.randint(0, 40)
            # Made-up intervals: some endless, some empty or backwards, some without a key.
            rows.append((k, rng.choice(["a", "a", "a", "b", None]), start, rng.choice([None, start, start - 3, start + rng.randint(1, 30)])))
        return rows

    a, b = spans(60), spans(50)
    left = spark.createDataFrame([(i, k, day(s), day(e)) for i, k, s, e in a], "i int, k string, s timestamp, e timestamp")
    right = spark.createDataFrame([(j, k, day(s), day(e)) for j, k, s, e in b], "j int, k string, t timestamp, f timestamp")
    end = lambda e: 999 if e is None else e
    want = sorted((i, j) for i, k, s, e in a for j, m, t, f in b if k is not None and k == m and max(s, t) < min(end(e), end(f)))
    for days in (1, 7, 100):
        got = overlap_join(left, right, ["k"], ("s", "e"), ("t", "f"), days * 86_400).select("i", "j").collect()
        assert sorted(map(tuple, got)) == want
    assert overlap_join(left.limit(0), right, ["k"], ("s", "e"), ("t", "f")).count() == 0


def test_strikes_equal_a_scan_of_each_account(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 2]), k, T0 + dt.timedelta(minutes=rng.randint(0, 5000) // 7 * 7), int(rng.random() < 0.7)) for k in range(900)]
    want = []
    for account in (1, 2):
        run = 0
        for _, k, _, failed in sorted((r for r in rows if r[0] == account), key=lambda r: (r[2], r[1])):
            run = run + 1 if failed else 0
            if run >= 3:
                want.append(k)
    got = failure_strikes(spark.createDataFrame(rows, "account_id long, event_id long, event_time timestamp, failed int"))
    assert sorted(r["event_id"] for r in got.collect()) == sorted(want)
