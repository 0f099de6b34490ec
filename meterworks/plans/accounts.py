"""Account snapshot, change feed, history, identity and organisation tree.

The change feed is a CDC stream: deliveries repeat (same ``change_id``),
arrival order differs from commit order, and ``seq`` orders an account's
changes.  Everything here is keyed by ``account_id`` or ``change_id``; the
feed has no hot account, and per-account windows hold only that account's
changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.functions.mask import email_key, masked_email
from meterworks.functions.text import norm_lower, norm_upper, trim_ws
from meterworks.functions.unicode import name_key, nfc
from meterworks.operators.asof import asof_join
from meterworks.operators.dedup import first_per_key
from meterworks.operators.delta import table_delta
from meterworks.operators.graph import connected_components, parent_chains
from meterworks.plans.ingest import CLEAN_EVENTS_SQL, clean_events, with_clean
from meterworks.sources.sinks import materialise, read_latest, write_changes, write_table
from meterworks.sources.tables import read_table, table_exists

IMAGE = [
    "account_name", "email", "plan", "country", "currency",
    "parent_account_id", "credit_limit", "status",
]
ACCOUNT_COLUMNS = ["account_id", *IMAGE, "created_at", "last_seq"]
SNAPSHOT_START = "2026-03-01 00:00:00"


# Order of deliveries of one change: earliest arrival first; equal arrivals
# should be copies, and if a feed breaks that, known values (nulls last) and
# then the smallest values win, so the pick is repeatable.
CHANGE_TIE_BREAK = ("account_id", "op", "seq", "changed_at", *IMAGE)
CHANGE_ORDER_SQL = "received_at, " + ", ".join(f"{c} NULLS LAST" for c in CHANGE_TIE_BREAK)


def first_change_deliveries(changes: DataFrame) -> DataFrame:
    """One row per change_id: its earliest delivery."""
    order = [F.col("received_at").asc()] + [F.col(c).asc_nulls_last() for c in CHANGE_TIE_BREAK]
    return first_per_key(changes, ["change_id"], order)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (its earliest delivery), with ``copies``.

    Deliveries of a change carry the same entry; only arrival time differs.
    """
    per_change = changes.groupBy("change_id").agg(
        F.count(F.lit(1)).alias("_deliveries"), F.min("received_at").alias("arrival")
    )
    first = first_change_deliveries(changes)
    return first.join(per_change, "change_id").withColumn("copies", F.col("_deliveries") - 1).drop("_deliveries")


def _change_struct() -> Column:
    """A change as a struct whose maximum is the one to apply: the highest
    ``seq``, of its deliveries the earliest, then the lowest ``change_id``."""
    return F.struct(
        "seq", (-F.unix_micros("received_at")).alias("earliness"), (-F.col("change_id")).alias("minus_change_id"), "op", *IMAGE
    )


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into an account table that keeps tombstones.

    ``current`` has the account columns plus ``last_seq``, ``deleted`` and
    ``last_change`` (the applied change, null for snapshot rows).  Per
    account the change with the highest ``seq`` wins (ties: earliest
    ``received_at``, lowest ``change_id``, then content), and only if it
    beats the applied one.  A D leaves a tombstone holding
    its change, so an older change arriving later cannot revive the row.
    Taking a maximum is commutative and idempotent: applying the same
    changes twice, in another order or split into batches gives the same
    table, even when a redelivery differs from the first delivery.
    """
    latest = changes.groupBy("account_id").agg(F.max(_change_struct()).alias("_c"))
    cur = current.select(
        "account_id",
        F.struct(*IMAGE, "created_at", "last_seq", "deleted", "last_change").alias("_o"),
    )
    joined = cur.join(latest, "account_id", "full")
    newer = F.col("_c").isNotNull() & (
        F.col("_o").isNull() | F.col("_o.last_change").isNull() | (F.col("_c") > F.col("_o.last_change"))
    )
    cols = [F.when(newer, F.col(f"_c.{c}")).otherwise(F.col(f"_o.{c}")).alias(c) for c in IMAGE]
    return joined.select(
        "account_id",
        *cols,
        F.col("_o.created_at").alias("created_at"),
        F.when(newer, F.col("_c.seq")).otherwise(F.col("_o.last_seq")).alias("last_seq"),
        F.when(newer, F.col("_c.op") == "D").otherwise(F.coalesce(F.col("_o.deleted"), F.lit(False))).alias("deleted"),
        F.when(newer, F.col("_c")).otherwise(F.col("_o.last_change")).alias("last_change"),
    )


def snapshot_state(accounts: DataFrame) -> DataFrame:
    """The snapshot as a merge state: no change applied, nothing deleted."""
    empty = F.lit(None).cast(
        "struct<seq:bigint,earliness:bigint,minus_change_id:bigint,op:string,account_name:string,email:string,plan:string,"
        "country:string,currency:string,parent_account_id:bigint,credit_limit:decimal(18,2),status:string>"
    )
    return accounts.select(
        "account_id", *IMAGE, "created_at",
        F.lit(None).cast("bigint").alias("last_seq"), F.lit(False).alias("deleted"),
        empty.alias("last_change"),
    )


def merge_account_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current accounts after applying the whole change feed to the snapshot."""
    accounts = read_table(spark, base_dir, "accounts")
    changes = read_table(spark, base_dir, "account_changes")
    merged = apply_changes(snapshot_state(accounts), changes)
    return merged.where(~F.col("deleted")).select(*ACCOUNT_COLUMNS)


def deleted_accounts(changes: DataFrame) -> DataFrame:
    """Accounts whose change to apply is a D, and when it was committed (``deleted_at``)."""
    last = changes.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max(F.struct(_change_struct().alias("change"), "changed_at")).alias("_last")
    )
    return last.where("_last.change.op = 'D'").select("account_id", F.col("_last.changed_at").alias("deleted_at"))


_FIRST_CHANGES_SQL = f"""
SELECT * FROM account_changes
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY {CHANGE_ORDER_SQL}) = 1
"""

LAST_CHANGE_ORDER_SQL = "seq DESC NULLS LAST, received_at NULLS LAST, change_id NULLS LAST, op DESC NULLS LAST, " + ", ".join(f"{c} DESC NULLS LAST" for c in IMAGE)

MERGE_ACCOUNT_CHANGES_SQL = f"""
WITH c AS (
  SELECT * FROM account_changes
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {LAST_CHANGE_ORDER_SQL}) = 1
)
SELECT coalesce(c.account_id, a.account_id) AS account_id,
  CASE WHEN c.seq IS NULL THEN a.account_name ELSE c.account_name END AS account_name,
  CASE WHEN c.seq IS NULL THEN a.email ELSE c.email END AS email,
  CASE WHEN c.seq IS NULL THEN a.plan ELSE c.plan END AS plan,
  CASE WHEN c.seq IS NULL THEN a.country ELSE c.country END AS country,
  CASE WHEN c.seq IS NULL THEN a.currency ELSE c.currency END AS currency,
  CASE WHEN c.seq IS NULL THEN a.parent_account_id ELSE c.parent_account_id END AS parent_account_id,
  CASE WHEN c.seq IS NULL THEN a.credit_limit ELSE c.credit_limit END AS credit_limit,
  CASE WHEN c.seq IS NULL THEN a.status ELSE c.status END AS status,
  a.created_at, c.seq AS last_seq
FROM accounts a FULL JOIN c ON a.account_id = c.account_id
WHERE c.op IS NULL OR c.op <> 'D'
"""


def write_merged_accounts(spark: SparkSession, base_dir: str, table_path: str) -> None:
    """Bring the accounts table at ``table_path`` up to date with the change feed.

    The table keeps tombstones and ``last_seq``.  Each run adds only the rows
    that changed; ``read_merged_accounts`` returns the table.  Snapshot rows
    that aren't stored yet are added too, so a run that stops midway is
    mended by the next one.  Rerunning with changes already applied adds
    nothing.
    """
    current = snapshot_state(read_table(spark, base_dir, "accounts"))
    changes = read_table(spark, base_dir, "account_changes")
    if not table_exists(spark, table_path):
        write_changes(apply_changes(current, changes), table_path, 0)
        return
    last = spark.read.parquet(table_path).agg(F.max("batch_id")).first()[0] or 0
    stored = read_merged_accounts(spark, table_path)
    current = stored.unionByName(current.join(stored, "account_id", "left_anti"))
    write_changes(apply_changes(current, changes).exceptAll(stored), table_path, last + 1)


def read_merged_accounts(spark: SparkSession, table_path: str) -> DataFrame:
    """The accounts table kept by ``write_merged_accounts``, tombstones included."""
    return read_latest(spark, table_path, ["account_id"])


def account_versions(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Type-2 validity intervals of every account."""
    snap = accounts.select(
        "account_id",
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit("S").alias("op"),
        F.lit(SNAPSHOT_START).cast("timestamp").alias("changed_at"),
        *IMAGE,
    )
    ch = first_change_deliveries(changes).select("account_id", "seq", "change_id", "op", "changed_at", *IMAGE)
    # Snapshot first, then changes by seq.  Only the account's own rows meet
    # in a window partition.
    w = Window.partitionBy("account_id").orderBy(F.col("seq").asc_nulls_first(), F.col("change_id").asc_nulls_first())
    steps = snap.unionByName(ch).withColumn("valid_to", F.lead("changed_at").over(w))
    opening = steps.where(F.col("op") != "D")
    wv = Window.partitionBy("account_id").orderBy(F.col("seq").asc_nulls_first(), F.col("change_id").asc_nulls_first())
    return opening.select(
        "account_id",
        F.row_number().over(wv).cast("int").alias("version"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "plan", "currency", "status", "country", "credit_limit", "parent_account_id",
    )


def account_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals (type-2 history) of every account."""
    return account_versions(
        read_table(spark, base_dir, "accounts"), read_table(spark, base_dir, "account_changes")
    )


ACCOUNT_HISTORY_SQL = f"""
WITH steps AS (
  SELECT account_id, NULL::BIGINT AS seq, NULL::BIGINT AS change_id, 'S' AS op,
         TIMESTAMPTZ '2026-03-01 00:00:00+00' AS changed_at,
         plan, currency, status, country, credit_limit, parent_account_id FROM accounts
  UNION ALL
  SELECT account_id, seq, change_id, op, changed_at, plan, currency, status, country, credit_limit, parent_account_id
  FROM ({_FIRST_CHANGES_SQL})
), s AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY seq NULLS FIRST, change_id NULLS FIRST) AS valid_to FROM steps
)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY seq NULLS FIRST, change_id NULLS FIRST) AS INTEGER) AS version,
  changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
  plan, currency, status, country, credit_limit, parent_account_id
FROM s WHERE op <> 'D'
"""


def write_account_history(spark: SparkSession, base_dir: str, table_path: str) -> None:
    """Bring the stored history at ``table_path`` up to date.

    Each run stores only the versions that are new or no longer true, beside
    the older rows; closed versions stay in the files they are in.  A change
    that arrives late, with a lower ``seq`` than changes already stored,
    shifts the versions after it, so those are stored anew.  All rows come
    from the snapshot and the feed, so a run that stops midway is mended by
    the next one.  ``read_account_history`` returns the table.
    """
    history = account_history(spark, base_dir)
    if not table_exists(spark, table_path):
        write_changes(history, table_path, 0)
        return
    last = spark.read.parquet(table_path).agg(F.max("batch_id")).first()[0] or 0
    write_changes(history.exceptAll(read_account_history(spark, table_path)), table_path, last + 1)


def read_account_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The history kept by ``write_account_history``."""
    return read_latest(spark, table_path, ["account_id", "version"])


def export_account_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """What turns the accounts snapshot into the current accounts, for partners who hold the snapshot."""
    old = read_table(spark, base_dir, "accounts")
    new = merge_account_changes(spark, base_dir).select(*old.columns)
    # Changes may name no account.
    delta = table_delta(old, new.where(F.col("account_id").isNotNull()), "account_id")
    return delta.select("account_id", "op", "changed", *IMAGE, "created_at")


def write_account_delta(spark: SparkSession, base_dir: str, path: str) -> None:
    """Store the delta for a partner as a table of its own, replacing an earlier one."""
    write_table(export_account_delta(spark, base_dir), path)


_COMPARED = ["account_name", "email", "plan", "country", "currency", "parent_account_id", "credit_limit", "status", "created_at"]
EXPORT_ACCOUNT_DELTA_SQL = f"""
WITH n AS (SELECT * FROM ({MERGE_ACCOUNT_CHANGES_SQL}) t WHERE account_id IS NOT NULL), d AS (
  SELECT coalesce(n.account_id, a.account_id) AS account_id,
    CASE WHEN a.account_id IS NULL THEN 'I' WHEN n.account_id IS NULL THEN 'D' ELSE 'U' END AS op,
    list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) AS diff,
    {", ".join(f"n.{c}" for c in _COMPARED)}
  FROM accounts a FULL JOIN n ON a.account_id = n.account_id
)
SELECT account_id, op, CASE WHEN op = 'U' THEN diff ELSE [] END AS changed,
  account_name, email, plan, country, currency, parent_account_id, credit_limit, status, created_at
FROM d WHERE op <> 'U' OR len(diff) > 0
"""


def asof_event_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean event with the account version in force at its event time."""
    ev = clean_events(spark, base_dir).select("event_id", "account_id", "event_time")
    # Read back from a table, the versions can be broadcast if they are few, and
    # a very active account's events can be split if they are not.
    versions = materialise(
        account_history(spark, base_dir).select("account_id", "version", "valid_from", "valid_to", "plan", "status"), "versions"
    )
    hit = asof_join(ev, versions, ["account_id"], "event_time", "valid_from")
    # Versions of one account may cover the same instant when commit times
    # go backwards; the highest version wins.
    return (
        hit.groupBy("event_id", "account_id", "event_time")
        .agg(F.max_by(F.struct("version", "plan", "status"), F.col("version")).alias("_v"))
        .select("event_id", "account_id", "event_time", "_v.version", "_v.plan", "_v.status")
    )


ASOF_EVENT_PLAN_SQL = with_clean(", h AS (" + ACCOUNT_HISTORY_SQL + """)
SELECT event_id, account_id, event_time, version, plan, status FROM (
  SELECT c.event_id, c.account_id, c.event_time, h.version, h.plan, h.status,
         row_number() OVER (PARTITION BY c.event_id ORDER BY h.version DESC NULLS LAST) AS r
  FROM clean c LEFT JOIN h ON h.account_id = c.account_id AND h.valid_from <= c.event_time
   AND (h.valid_to IS NULL OR c.event_time < h.valid_to)
) t WHERE r = 1
""")


def change_feed_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per change: redeliveries, whether its account is known, arrival order."""
    accounts = read_table(spark, base_dir, "accounts").select("account_id").withColumn("_snap", F.lit(True))
    ch = distinct_changes(read_table(spark, base_dir, "account_changes"))
    w_acc = Window.partitionBy("account_id")
    first_insert = F.min(F.when(F.col("op") == "I", F.col("seq"))).over(w_acc)
    later = Window.partitionBy("account_id").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    audited = (
        ch.join(accounts, "account_id", "left")
        .withColumn("known", F.coalesce(F.col("_snap"), F.lit(False)) | F.coalesce(first_insert < F.col("seq"), F.lit(False)))
        .withColumn("out_of_order", F.coalesce(F.min("arrival").over(later) < F.col("arrival"), F.lit(False)))
    )
    return audited.select(
        "change_id", "account_id", "op", "seq", "copies", "known", "out_of_order",
        (F.col("op").isin("U", "D") & ~F.col("known")).alias("orphan_op"),
    )


CHANGE_FEED_AUDIT_SQL = f"""
WITH n AS (
  SELECT change_id, count(*) - 1 AS copies, min(received_at) AS arrival FROM account_changes GROUP BY change_id
), d AS (
  SELECT f.change_id, f.account_id, f.op, f.seq, n.copies, n.arrival
  FROM ({_FIRST_CHANGES_SQL}) f JOIN n USING (change_id)
), k AS (
  SELECT d.*,
    (EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = d.account_id)
     OR EXISTS (SELECT 1 FROM d i WHERE i.account_id = d.account_id AND i.op = 'I' AND i.seq < d.seq)) AS known,
    EXISTS (SELECT 1 FROM d o WHERE o.account_id = d.account_id AND o.seq > d.seq AND o.arrival < d.arrival) AS out_of_order
  FROM d
)
SELECT change_id, account_id, op, seq, copies, known, out_of_order, op IN ('U', 'D') AND NOT known AS orphan_op FROM k
"""


def account_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group accounts of one customer: equal email, or equal name and country."""
    accounts = read_table(spark, base_dir, "accounts").select("account_id", "account_name", "email", "country")
    keyed = accounts.select(
        "account_id",
        norm_lower("email").alias("_email"),
        name_key("account_name").alias("_name"),
        norm_upper("country").alias("_country"),
    )
    by_email = keyed.where(F.col("_email").isNotNull()).select(
        "account_id", F.concat(F.lit("e:"), "_email").alias("_key")
    )
    by_name = keyed.where(
        F.col("_name").isNotNull() & (F.col("_name") != "") & F.col("_country").isNotNull()
    ).select("account_id", F.concat(F.lit("n:"), F.to_json(F.array("_name", "_country"))).alias("_key"))
    components = connected_components(by_email.unionByName(by_name), "account_id", "_key")
    grouped = accounts.select("account_id").join(components, "account_id", "left").withColumn(
        "group_id", F.coalesce("component", "account_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("account_id", "group_id", "group_size")


def account_tree_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's root, depth, own and whole-subtree clean event counts."""
    accounts = read_table(spark, base_dir, "accounts").select("account_id", "parent_account_id")
    chains = parent_chains(accounts, "account_id", "parent_account_id")
    own = clean_events(spark, base_dir).groupBy("account_id").agg(F.count(F.lit(1)).alias("own_events"))
    per_account = chains.join(own, "account_id", "left").select(
        "account_id", "chain", F.coalesce("own_events", F.lit(0)).cast("bigint").alias("own_events")
    )
    # Each account counts once for every account on its chain (itself
    # included); the rows produced are bounded by accounts x depth.
    ancestors = per_account.select(F.explode("chain").alias("_anc"), "own_events")
    subtree = ancestors.groupBy("_anc").agg(
        F.count(F.lit(1)).alias("subtree_accounts"), F.sum("own_events").alias("subtree_events")
    )
    return per_account.join(subtree, per_account["account_id"] == subtree["_anc"], "left").select(
        "account_id",
        F.element_at("chain", -1).alias("root_account_id"),
        (F.size("chain") - 1).cast("int").alias("depth"),
        "own_events",
        F.coalesce("subtree_accounts", F.lit(1)).cast("bigint").alias("subtree_accounts"),
        F.coalesce("subtree_events", F.lit(0)).cast("bigint").alias("subtree_events"),
    )


ACCOUNT_TREE_USAGE_SQL = f"""
WITH RECURSIVE clean AS ({CLEAN_EVENTS_SQL}),
ch(s, nxt, path) AS (
  SELECT account_id, parent_account_id, [account_id] FROM accounts
  UNION ALL
  SELECT ch.s, a.parent_account_id, list_append(ch.path, a.account_id)
  FROM ch JOIN accounts a ON a.account_id = ch.nxt
  WHERE NOT list_contains(ch.path, a.account_id)
), chains AS (
  SELECT s AS account_id, arg_max(path, len(path)) AS path FROM ch GROUP BY s
), own AS (
  SELECT account_id, count(*) AS n FROM clean GROUP BY account_id
), pa AS (
  SELECT c.account_id, c.path, coalesce(o.n, 0) AS own_events FROM chains c LEFT JOIN own o USING (account_id)
), anc AS (
  SELECT unnest(path) AS anc, own_events FROM pa
)
SELECT pa.account_id, pa.path[len(pa.path)] AS root_account_id, CAST(len(pa.path) - 1 AS INTEGER) AS depth,
  CAST(pa.own_events AS BIGINT) AS own_events,
  (SELECT count(*) FROM anc WHERE anc.anc = pa.account_id) AS subtree_accounts,
  CAST((SELECT sum(own_events) FROM anc WHERE anc.anc = pa.account_id) AS BIGINT) AS subtree_events
FROM pa
"""


def mask_account_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shareable account table: emails masked but still comparable by key."""
    accounts = read_table(spark, base_dir, "accounts")
    return accounts.select(
        "account_id",
        nfc(trim_ws("account_name")).alias("account_name"),
        masked_email("email").alias("masked_email"),
        email_key("email").alias("email_key"),
        "plan",
        "country",
    )


MASK_ACCOUNT_EMAILS_SQL = """
WITH a AS (
  SELECT *, lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) AS e FROM accounts
)
SELECT account_id, nfc_normalize(trim(account_name, ' ' || chr(9) || chr(10) || chr(13))) AS account_name,
  CASE WHEN e IS NOT NULL THEN left(split_part(e, '@', 1), 1) || '***@' ||
    CASE WHEN contains(e, '@') THEN split_part(e, '@', -1) ELSE '' END END AS masked_email,
  sha256(e) AS email_key, plan, country
FROM a
"""


BILL_USAGE_BY_PLAN_VERSION_SQL = with_clean(", h AS (" + ACCOUNT_HISTORY_SQL + """)
, ev AS (
  SELECT c.event_id, c.account_id, c.meter, c.quantity, c.event_time, h.plan, h.currency
  FROM clean c LEFT JOIN h ON h.account_id = c.account_id AND h.valid_from <= c.event_time
   AND (h.valid_to IS NULL OR c.event_time < h.valid_to)
  WHERE c.event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND c.event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY h.version DESC NULLS LAST) = 1
), p AS (
  SELECT * FROM price_book
  QUALIFY row_number() OVER (PARTITION BY meter, plan, currency, effective_from ORDER BY price_id DESC) = 1
), iv AS (
  SELECT *, lead(effective_from) OVER (PARTITION BY meter, plan, currency ORDER BY effective_from) AS valid_to FROM p
), priced AS (
  SELECT ev.*, iv.price_id, CAST(ev.quantity AS DECIMAL(38,6)) * iv.unit_price AS amount
  FROM ev LEFT JOIN iv ON iv.meter = ev.meter AND iv.plan = ev.plan AND iv.currency = ev.currency
   AND iv.effective_from <= ev.event_time AND (iv.valid_to IS NULL OR ev.event_time < iv.valid_to)
)
SELECT account_id, meter, plan, currency, count(*) AS events,
  CAST(sum(quantity) AS DECIMAL(38,6)) AS quantity,
  CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS amount,
  count(*) FILTER (WHERE price_id IS NULL) AS unpriced_events
FROM priced GROUP BY account_id, meter, plan, currency
""")
