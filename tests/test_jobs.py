"""Writes, reruns and restarts: the laws the jobs promise."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows
from meterworks.operators.delta import apply_delta
from meterworks.plans import accounts, arrivals, billing, capacity, erasure, ingest, timelines, usage
from meterworks.sources.sinks import read_latest
from meterworks.sources.tables import read_table, table_exists
from meterworks.streaming import jobs
from meterworks.streaming.pipeline import first_delivery_stage

SF = "sf0.001"


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="meterworks-test-")
    yield path
    shutil.rmtree(path)


def _ids(df):
    return {r[0] for r in df.select("event_id").collect()}


def test_ingest_writes_partitioned_tables_and_rerun_replaces(spark, scratch):
    base = data_dir("odd")
    clean_path, quar_path = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    for _ in range(2):
        ingest.write_ingest(spark, base, clean_path, quar_path)
    clean = spark.read.parquet(clean_path)
    quar = spark.read.parquet(quar_path)
    assert any(d.startswith("event_date=") for d in os.listdir(clean_path))
    assert {"attrs", "tags", "payload"} <= set(clean.columns)
    raw_ids = _ids(read_table(spark, base, "meter_events"))
    c, q = _ids(clean), _ids(quar)
    assert clean.count() == len(c) and quar.count() == len(q)
    assert not (c & q) and (c | q) == raw_ids


def test_quarantine_reason_order_on_made_up_rows(spark, scratch):
    # Made-up feed rows, one per rule, plus a valid one and its later resend.
    base = os.path.join(scratch, "in")
    os.makedirs(base)
    shutil.copy(os.path.join(data_dir(SF), "accounts.parquet"), base)
    acct = read_table(spark, base, "accounts").first()["account_id"]
    rows = [
        (1, None, "api_requests", "1", "2026-03-02 00:00:00", "2026-03-02 00:00:01"),
        (2, -5, "api_requests", "1", "2026-03-02 00:00:00", "2026-03-02 00:00:01"),
        (3, acct, None, "1", "2026-03-02 00:00:00", "2026-03-02 00:00:01"),
        (4, acct, "legacy_units", "1", "2026-03-02 00:00:00", "2026-03-02 00:00:01"),
        (5, acct, " API_Requests ", None, "2026-03-02 00:00:00", "2026-03-02 00:00:01"),
        (6, acct, "seat_days", "1", None, "2026-03-02 00:00:01"),
        (7, acct, " Seat_Days", "-2.5", "2026-03-02 00:00:00", "2026-03-02 00:00:01"),
        (7, acct, "seat_days", "99", "2026-03-02 00:00:00", "2026-03-05 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "event_id bigint, account_id bigint, meter string, q string, et string, ia string")
    df.select(
        "event_id", "account_id", "meter", F.col("q").cast("decimal(18,6)").alias("quantity"),
        F.col("et").cast("timestamp").alias("event_time"), F.col("ia").cast("timestamp").alias("ingested_at"),
        F.lit("EU-1 ").alias("region"), F.lit("sdk").alias("source"),
        F.lit(None).cast("struct<client:string,client_version:string,retries:int,sampled:boolean>").alias("attrs"),
        F.lit(None).cast("array<string>").alias("tags"), F.lit(None).cast("string").alias("payload"),
    ).write.parquet(os.path.join(base, "meter_events.parquet"))
    reasons = {r["event_id"]: r["reason"] for r in ingest.quarantine_meter_events(spark, base).collect()}
    assert reasons == {
        1: "missing_account", 2: "unknown_account", 3: "missing_meter",
        4: "unknown_meter", 5: "missing_quantity", 6: "missing_event_time",
    }
    clean = ingest.ingest_meter_events(spark, base).collect()
    assert [(r["event_id"], r["meter"], r["region"], str(r["quantity"])) for r in clean] == [
        (7, "seat_days", "eu-1", "-2.500000")
    ]


def test_merge_is_order_free_and_idempotent(spark):
    base = data_dir("odd")
    snap = accounts.snapshot_state(read_table(spark, base, "accounts"))
    changes = read_table(spark, base, "account_changes")
    once = accounts.apply_changes(snap, changes)
    twice = accounts.apply_changes(once, changes.orderBy(F.rand(3)))
    halves = changes.randomSplit([0.5, 0.5], seed=9)
    stepwise = accounts.apply_changes(accounts.apply_changes(snap, halves[1]), halves[0])
    cols = accounts.ACCOUNT_COLUMNS + ["deleted"]
    assert_same_rows(twice.select(*cols).collect(), once.select(*cols).collect())
    assert_same_rows(stepwise.select(*cols).collect(), once.select(*cols).collect())


def test_write_merged_accounts_rerun_leaves_table_unchanged(spark, scratch):
    base = data_dir(SF)
    table = os.path.join(scratch, "accounts")
    accounts.write_merged_accounts(spark, base, table)
    first = spark.read.parquet(table).drop("batch_id").collect()
    accounts.write_merged_accounts(spark, base, table)
    assert_same_rows(spark.read.parquet(table).drop("batch_id").collect(), first)
    # A stop while the table was first written: some rows are missing.
    parts = sorted(f for f in os.listdir(os.path.join(table, "batch_id=0")) if f.startswith("part-"))
    os.remove(os.path.join(table, "batch_id=0", parts[0]))
    accounts.write_merged_accounts(spark, base, table)
    live = accounts.read_merged_accounts(spark, table).where(~F.col("deleted")).select(*accounts.ACCOUNT_COLUMNS)
    assert_same_rows(live.collect(), accounts.merge_account_changes(spark, base).collect())


def test_of_changes_with_one_seq_the_earliest_delivery_counts(spark):
    # Made-up deliveries of one account's changes; the names tell them apart.
    rows = [
        (1, 7, 5, "2026-03-02 00:00:09", "late"), (3, 7, 5, "2026-03-02 00:00:01", "higher id"),
        (2, 7, 5, "2026-03-02 00:00:01", "wins"), (9, 7, 4, "2026-03-01 00:00:00", "older"),
    ]
    feed = spark.createDataFrame(rows, "change_id bigint, account_id bigint, seq bigint, r string, account_name string")
    missing = [F.lit(None).cast("string").alias(c) for c in ("email", "plan", "country", "currency", "status")]
    changes = feed.select(
        "*", F.col("r").cast("timestamp").alias("received_at"), F.lit("U").alias("op"), *missing,
        F.lit(None).cast("bigint").alias("parent_account_id"), F.lit(None).cast("decimal(18,2)").alias("credit_limit"),
    )
    state = accounts.snapshot_state(read_table(spark, data_dir(SF), "accounts").limit(0))
    for change in (1, 2, 3, 9):  # one by one, as a stream may bring them
        state = accounts.apply_changes(state, changes.where(F.col("change_id") == change))
    assert [r["account_name"] for r in state.collect()] == ["wins"]


def test_history_write_takes_in_late_changes(spark, scratch):
    # The real feed in two parts; the second holds changes older than the first's.
    base, table = os.path.join(scratch, "in"), os.path.join(scratch, "history")
    feed = os.path.join(base, "account_changes.parquet")
    os.makedirs(feed)
    shutil.copy(os.path.join(data_dir(SF), "accounts.parquet"), base)
    changes = pq.read_table(os.path.join(data_dir(SF), "account_changes.parquet")).sort_by([("seq", "descending")])
    half = changes.num_rows // 2
    for i, part in enumerate([changes.slice(0, half), changes.slice(half)]):
        pq.write_table(part, os.path.join(feed, f"part-{i}.parquet"))
        accounts.write_account_history(spark, base, table)
    stored = accounts.read_account_history(spark, table)
    assert_same_rows(stored.collect(), accounts.account_history(spark, data_dir(SF)).select(*stored.columns).collect())


def test_one_new_change_leaves_all_other_stored_versions_in_their_files(spark, scratch):
    base, table = os.path.join(scratch, "in"), os.path.join(scratch, "history")
    feed = os.path.join(base, "account_changes.parquet")
    os.makedirs(feed)
    shutil.copy(os.path.join(data_dir(SF), "accounts.parquet"), base)
    changes = pq.read_table(os.path.join(data_dir(SF), "account_changes.parquet"))
    pq.write_table(changes, os.path.join(feed, "part-0.parquet"))
    accounts.write_account_history(spark, base, table)
    files = {f: os.stat(f).st_mtime_ns for f in spark.read.parquet(table).inputFiles() for f in [f.removeprefix("file://")]}
    # A made-up change: the account with the latest one changes once more.
    last = max((r for r in changes.to_pylist() if r["op"] == "U"), key=lambda r: r["seq"])
    later = last["received_at"] + dt.timedelta(days=90)
    new = dict(last, change_id=10**12, seq=last["seq"] + 10**6, changed_at=later, received_at=later, plan="free")
    pq.write_table(changes.schema.empty_table().from_pylist([new], changes.schema), os.path.join(feed, "part-1.parquet"))
    accounts.write_account_history(spark, base, table)
    assert all(os.stat(f).st_mtime_ns == t for f, t in files.items())
    added = spark.read.parquet(table).where("batch_id = 1").collect()
    assert {r["account_id"] for r in added} == {last["account_id"]} and len(added) == 2
    stored = accounts.read_account_history(spark, table)
    assert_same_rows(stored.collect(), accounts.account_history(spark, base).select(*stored.columns).collect())


def test_account_delta_turns_the_snapshot_into_the_current_accounts(spark, scratch):
    base = data_dir("odd")
    accounts.write_account_delta(spark, base, scratch + "/delta")
    delta, old = spark.read.parquet(scratch + "/delta"), read_table(spark, base, "accounts")
    new = accounts.merge_account_changes(spark, base).where("account_id is not null").select(*old.columns).collect()
    once = apply_delta(old, delta, "account_id")
    assert_same_rows(once.collect(), new)
    assert_same_rows(apply_delta(once, delta, "account_id").collect(), new)


def test_bill_month_rerun_replaces_only_that_month(spark, scratch):
    base = data_dir(SF)
    out = os.path.join(scratch, "bills")
    billing.write_bill_month(spark, base, out, ("2026-02-01 00:00:00", "2026-03-01 00:00:00"))
    billing.write_bill_month(spark, base, out)
    billing.write_bill_month(spark, base, out)
    months = {d for d in os.listdir(out) if d.startswith("billing_month=")}
    assert months >= {"billing_month=2026-03"}
    march = spark.read.parquet(os.path.join(out, "billing_month=2026-03"))
    assert march.count() == billing.bill_usage_monthly(spark, base).count()


def test_incremental_daily_usage_independent_of_run_bounds(spark):
    base = data_dir(SF)
    want = usage.daily_usage_report(spark, base).collect()
    for runs in (1, 3):
        assert_same_rows(arrivals.incremental_daily_usage(spark, base, runs=runs).collect(), want)


def test_stream_restart_with_new_input_counts_each_event_once(spark, scratch):
    # The real feed, cut in two by arrival time: the second part arrives after a stop.
    base = os.path.join(scratch, "in")
    feed = os.path.join(base, "meter_events.parquet")
    os.makedirs(feed)
    for t in ("accounts", "account_changes"):
        shutil.copy(os.path.join(data_dir(SF), f"{t}.parquet"), base)
    table = pq.read_table(os.path.join(data_dir(SF), "meter_events.parquet"))
    cut = table.num_rows // 2
    pq.write_table(table.slice(0, cut), os.path.join(feed, "part-0.parquet"))
    work = os.path.join(scratch, "work")
    jobs.hourly_usage_job(spark, base, work)
    pq.write_table(table.slice(cut), os.path.join(feed, "part-1.parquet"))
    out = jobs.hourly_usage_job(spark, base, work)
    jobs.hourly_usage_job(spark, base, work)
    got = jobs.read_hourly_usage(spark, out).select("window_start", "window_end", "account_id", "meter", "events", "quantity").collect()
    clean = ingest.clean_events(spark, base)
    want = clean.groupBy(F.window("event_time", "1 hour").alias("w"), "account_id", "meter").agg(
        F.count(F.lit(1)).alias("events"), F.sum("quantity").cast("decimal(38,6)").alias("quantity")
    ).select(F.col("w.start"), F.col("w.end"), "account_id", "meter", "events", "quantity").collect()
    assert_same_rows(got, want)
    firsts = spark.read.parquet(os.path.join(work, "first_deliveries"))
    assert firsts.count() == firsts.select("event_id").distinct().count()


def test_sliding_usage_stores_each_event_once_and_restarts(spark, scratch, duck_factory):
    # The real feed, cut in two by arrival time: the second part arrives after a stop.
    base, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    feed = os.path.join(base, "meter_events.parquet")
    os.makedirs(feed)
    shutil.copy(os.path.join(data_dir(SF), "accounts.parquet"), base)
    table = pq.read_table(os.path.join(data_dir(SF), "meter_events.parquet"))
    cut = table.num_rows // 2
    pq.write_table(table.slice(0, cut), os.path.join(feed, "part-0.parquet"))
    jobs.quarter_usage_job(spark, base, work)
    pq.write_table(table.slice(cut), os.path.join(feed, "part-1.parquet"))
    out = jobs.quarter_usage_job(spark, base, work)
    stored = read_latest(spark, out, ["quarter", "meter", "account_id"])
    assert stored.agg(F.sum("events")).first()[0] == ingest.clean_events(spark, base).count()
    want = duck_factory(data_dir(SF)).execute(jobs.STREAM_SLIDING_USAGE_SQL).fetchall()
    assert_same_rows(jobs.read_sliding_usage(spark, out).collect(), want)


def test_change_feed_stream_restart(spark, scratch):
    base = os.path.join(scratch, "in")
    feed = os.path.join(base, "account_changes.parquet")
    os.makedirs(feed)
    shutil.copy(os.path.join(data_dir(SF), "accounts.parquet"), base)
    table = pq.read_table(os.path.join(data_dir(SF), "account_changes.parquet"))
    cut = table.num_rows // 3
    pq.write_table(table.slice(0, cut), os.path.join(feed, "part-0.parquet"))
    work = os.path.join(scratch, "work")
    jobs.change_feed_merge_job(spark, base, work)
    pq.write_table(table.slice(cut), os.path.join(feed, "part-1.parquet"))
    # The older third again: redelivered changes must be harmless.
    pq.write_table(table.slice(0, cut), os.path.join(feed, "part-2.parquet"))
    table_path = jobs.change_feed_merge_job(spark, base, work)
    got = jobs.latest_accounts(spark, table_path).collect()
    assert_same_rows(got, accounts.merge_account_changes(spark, data_dir(SF)).collect())


def test_alert_stream_restart_fires_each_alert_once(spark, scratch, duck_factory):
    # The real feed, cut in three by arrival time; each part arrives after a stop.
    base = os.path.join(scratch, "in")
    feed = os.path.join(base, "meter_events.parquet")
    os.makedirs(feed)
    shutil.copy(os.path.join(data_dir("sf0.01"), "accounts.parquet"), base)
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "meter_events.parquet"))
    cuts = [0, table.num_rows // 3, 2 * table.num_rows // 3, table.num_rows]
    work = os.path.join(scratch, "work")
    for i in range(3):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(feed, f"part-{i}.parquet"))
        out = jobs.quantity_alerts_job(spark, base, work)
    got = spark.read.parquet(out).drop("batch_id").collect()
    want = duck_factory(data_dir("sf0.01")).execute(jobs.STREAM_QUANTITY_ALERTS_SQL).fetchall()
    assert_same_rows(got, want)


def test_session_stream_merges_sessions_across_restarts(spark, scratch, duck_factory):
    # The odd feed in four arrival-time parts (the file itself is not in
    # arrival order); late rows in later parts extend or merge sessions
    # written by earlier runs.
    base = os.path.join(scratch, "in")
    feed = os.path.join(base, "meter_events.parquet")
    os.makedirs(feed)
    shutil.copy(os.path.join(data_dir("odd"), "accounts.parquet"), base)
    table = pq.read_table(os.path.join(data_dir("odd"), "meter_events.parquet")).sort_by("ingested_at")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    work = os.path.join(scratch, "work")
    for i in range(4):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(feed, f"part-{i}.parquet"))
        out = jobs.sessions_job(spark, base, work)
    got = jobs.read_sessions(spark, out).collect()
    want = duck_factory(data_dir("odd")).execute(jobs.STREAM_SESSIONS_SQL).fetchall()
    assert_same_rows(got, want)


def _forget_last_commit(checkpoint_dir):
    """Drop the newest commit-log entry: the next start replays that batch."""
    commits = os.path.join(checkpoint_dir, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_batches_do_not_double_count(spark, scratch, duck_factory):
    # The real feeds in two arrival-time parts; the second batch is replayed
    # as after a crash between writing its output and committing it.
    base = os.path.join(scratch, "in")
    events = os.path.join(base, "meter_events.parquet")
    changes = os.path.join(base, "account_changes.parquet")
    os.makedirs(events)
    os.makedirs(changes)
    src = data_dir("sf0.01")
    shutil.copy(os.path.join(src, "accounts.parquet"), base)
    ev = pq.read_table(os.path.join(src, "meter_events.parquet"))
    ch = pq.read_table(os.path.join(src, "account_changes.parquet"))
    work = os.path.join(scratch, "work")
    for i, (lo, hi) in enumerate([(0, 0.5), (0.5, 1.0)]):
        a, b = int(lo * ev.num_rows), int(hi * ev.num_rows)
        pq.write_table(ev.slice(a, b - a), os.path.join(events, f"part-{i}.parquet"))
        a, b = int(lo * ch.num_rows), int(hi * ch.num_rows)
        pq.write_table(ch.slice(a, b - a), os.path.join(changes, f"part-{i}.parquet"))
        jobs.quantity_alerts_job(spark, base, work)
        jobs.change_feed_merge_job(spark, base, work)
    _forget_last_commit(os.path.join(work, "chk_alerts"))
    _forget_last_commit(os.path.join(work, "chk_changes"))
    alerts = jobs.quantity_alerts_job(spark, base, work)
    table = jobs.change_feed_merge_job(spark, base, work)
    duck = duck_factory(src)
    assert_same_rows(spark.read.parquet(alerts).drop("batch_id").collect(), duck.execute(jobs.STREAM_QUANTITY_ALERTS_SQL).fetchall())
    assert_same_rows(jobs.latest_accounts(spark, table).collect(), duck.execute(accounts.MERGE_ACCOUNT_CHANGES_SQL).fetchall())


def test_incremental_run_redone_after_stop_counts_once(spark, scratch):
    base = data_dir(SF)
    state = arrivals.DailyUsageState(os.path.join(scratch, "daily"))
    raw = read_table(spark, base, "meter_events")
    times = sorted(r[0] for r in raw.select("ingested_at").distinct().collect())
    middle, last = times[len(times) // 2], times[-1]
    arrivals.update_daily_usage(spark, base, state, middle)
    arrivals.update_daily_usage(spark, base, state, last)
    # A stop before the second run recorded its bound: drop that record.
    newest = max(
        (f for f in os.listdir(state.progress) if f.endswith(".parquet")),
        key=lambda f: os.path.getmtime(os.path.join(state.progress, f)),
    )
    os.remove(os.path.join(state.progress, newest))
    assert arrivals.last_boundary(spark, state)[0] == 0
    arrivals.update_daily_usage(spark, base, state, last)
    got = arrivals.read_daily_usage(spark, state).collect()
    assert_same_rows(got, usage.daily_usage_report(spark, base).collect())


def test_stream_jobs_share_one_first_delivery_stage(spark, scratch, duck_factory):
    base = data_dir(SF)
    work = os.path.join(scratch, "shared")
    hourly = jobs.hourly_usage_job(spark, base, work)
    sessions = jobs.sessions_job(spark, base, work)
    duck = duck_factory(base)
    assert_same_rows(jobs.read_hourly_usage(spark, hourly).collect(), duck.execute(jobs.STREAM_USAGE_HOURLY_SQL).fetchall())
    assert_same_rows(jobs.read_sessions(spark, sessions).collect(), duck.execute(jobs.STREAM_SESSIONS_SQL).fetchall())
    assert sorted(d for d in os.listdir(os.path.join(work, "first_deliveries")) if d.startswith("batch_id=")) == ["batch_id=0"]


def test_watermark_stream_emits_closed_windows_once(spark, scratch, duck_factory):
    # The real feed in three arrival-time parts, so the watermark advances
    # between micro-batches and rows behind it are dropped.
    base = os.path.join(scratch, "in")
    feed = os.path.join(base, "meter_events.parquet")
    os.makedirs(feed)
    src = data_dir("sf0.01")
    shutil.copy(os.path.join(src, "accounts.parquet"), base)
    table = pq.read_table(os.path.join(src, "meter_events.parquet"))
    n = table.num_rows
    for i, (a, b) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        pq.write_table(table.slice(a, b - a), os.path.join(feed, f"part-{i}.parquet"))
    got = jobs.stream_watermark_hourly(spark, base).collect()
    full = {
        (r[0].replace(tzinfo=None), r[2], r[3]): r[4]
        for r in duck_factory(src).execute(
            "SELECT timezone('UTC', window_start), window_end, account_id, meter, events FROM ("
            + jobs.STREAM_USAGE_HOURLY_SQL + ")"
        ).fetchall()
    }
    max_event = max(r[0] for r in duck_factory(src).execute(
        "SELECT timezone('UTC', max(event_time)) FROM meter_events").fetchall())
    keys = [(r["window_start"].replace(tzinfo=None), r["account_id"], r["meter"]) for r in got]
    assert len(keys) == len(set(keys))
    for r, k in zip(got, keys):
        assert k in full
        assert 1 <= r["events"] <= full[k]
        assert r["window_end"].replace(tzinfo=None) <= max_event


def test_sessions_part_at_a_gap_of_exactly_thirty_minutes(spark, scratch):
    # Made-up events of one account: 0, 29:59, then exactly 30 minutes later.
    base = os.path.join(scratch, "in")
    os.makedirs(base)
    shutil.copy(os.path.join(data_dir(SF), "accounts.parquet"), base)
    account = read_table(spark, base, "accounts").agg(F.min("account_id")).first()[0]
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(k, account, "egress_gb", start + dt.timedelta(seconds=s)) for k, s in enumerate((0, 1799, 1799 + 1800))]
    events = spark.createDataFrame(rows, "event_id bigint, account_id bigint, meter string, event_time timestamp").select(
        "*", F.lit(1).cast("decimal(18,6)").alias("quantity"), F.col("event_time").alias("ingested_at"),
        F.lit("eu-1").alias("region"), F.lit("sdk").alias("source"),
    )
    events.coalesce(1).write.parquet(os.path.join(base, "meter_events.parquet"))
    got = jobs.stream_sessions(spark, base).orderBy("session_start").select("events", F.unix_seconds("session_end")).collect()
    t0 = int(start.timestamp())
    assert [tuple(r) for r in got] == [(2, t0 + 1799 + 1800), (1, t0 + 1799 + 3600)]


def test_a_read_error_is_not_taken_for_a_missing_table(spark, scratch):
    assert not table_exists(spark, os.path.join(scratch, "nothing"))
    broken = os.path.join(scratch, "broken.parquet")
    with open(broken, "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        table_exists(spark, broken)


@pytest.mark.parametrize("half_written", [False, True])
def test_first_deliveries_survive_a_stop_before_the_commit(spark, scratch, half_written):
    base, work = data_dir(SF), os.path.join(scratch, "work")
    sink = first_delivery_stage(spark, base, work)
    _forget_last_commit(os.path.join(work, "chk_first_deliveries"))
    if half_written:
        last = os.path.join(sink, max(os.listdir(sink)))
        parts = sorted(f for f in os.listdir(last) if f.startswith("part-"))
        for name in ["_SUCCESS", *parts[1:]]:
            os.remove(os.path.join(last, name))
    got = spark.read.parquet(first_delivery_stage(spark, base, work))
    want = read_table(spark, base, "meter_events").select("event_id").distinct().count()
    assert got.count() == got.select("event_id").distinct().count() == want


# Queries over clean events, with the number of joins by account that their events go through.
ACCOUNT_JOINS = [
    (ingest.ingest_meter_events, 1), (timelines.running_usage_per_account, 1), (usage.usage_by_region_meter, 1),
    (usage.usage_cube, 2), (usage.daily_usage_report, 1), (usage.account_activity_span, 1), (usage.tag_usage, 1),
    (billing.asof_event_prices, 2), (billing.bill_usage_monthly, 2), (billing.top_accounts_by_amount, 2),
    (billing.events_without_price, 2), (billing.outage_affected_usage, 1), (billing.credit_limit_breaches, 2),
    (billing.bill_usage_by_plan_version, 2), (billing.outage_credit_notes, 2), (billing.invoice_late_adjustments, 2),
    (accounts.asof_event_plan, 2), (accounts.account_tree_usage, 1),
]


@pytest.mark.parametrize("query,joins", ACCOUNT_JOINS, ids=[q.__name__ for q, _ in ACCOUNT_JOINS])
def test_joins_split_the_rows_of_a_very_active_account(spark, query, joins):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = query(spark, data_dir("sf0.01"))
        rows.collect()
        final = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("skew=true") >= joins
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_closed_invoices_and_late_adjustments_make_the_month(spark, scratch):
    base, out = data_dir("sf0.01"), os.path.join(scratch, "adjustments")
    for _ in range(2):
        billing.write_late_adjustments(spark, base, out)
    stored = spark.read.parquet(out)
    lines = {(r["account_id"], r["meter"]): r["amount"] or 0 for r in billing.bill_usage_monthly(spark, base).collect()}
    rows = stored.collect()
    assert rows and len({(r["account_id"], r["meter"]) for r in rows}) == len(rows)
    for r in rows:
        assert r["late_events"] > 0
        assert r["invoiced_amount"] + r["adjustment"] == lines[r["account_id"], r["meter"]]


def test_forecast_beats_repeating_last_week(spark):
    base = data_dir("sf0.01")
    rows = capacity.forecast_hourly_load(spark, base).collect()
    week = dt.timedelta(days=7)
    counted = ingest.clean_events(spark, base).groupBy("region", F.date_trunc("hour", "event_time").alias("t")).count()
    came = {(r["region"], r["t"]): r["count"] for r in counted.collect()}
    ours = sum((r["forecast"] - r["actual"]) ** 2 for r in rows)
    repeated = sum((came.get((r["region"], r["hour_start"] - week), 0) - r["actual"]) ** 2 for r in rows)
    assert len(rows) == 168 * len({r["region"] for r in rows})
    assert ours < repeated


def test_erasure_leaves_nothing_and_changes_no_invoice(spark, scratch):
    base = data_dir("odd")
    erasure.write_erased_tables(spark, base, scratch)
    shutil.copy(os.path.join(base, "price_book.parquet"), scratch)
    before = erasure.erase_deleted_accounts(spark, base).collect()
    after = erasure.erase_deleted_accounts(spark, scratch).collect()
    assert {(r["account_id"], r["deleted_at"]) for r in after} == {(r["account_id"], r["deleted_at"]) for r in before}
    assert any(r["event_rows"] for r in before) and any(r["account_rows"] for r in before)
    assert not any(r["account_rows"] or r["change_rows"] or r["event_rows"] for r in after)
    for report in (accounts.merge_account_changes, billing.bill_usage_monthly):
        assert_same_rows(report(spark, scratch).collect(), report(spark, base).collect())
