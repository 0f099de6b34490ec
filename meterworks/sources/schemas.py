"""Declared schemas of every input table.

Schemas are DDL strings.  Tables are always read with these schemas, never an inferred one, so a
malformed file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

METER_EVENTS = (
    "event_id bigint, account_id bigint, meter string, quantity decimal(18,6), "
    "event_time timestamp, ingested_at timestamp, region string, source string, "
    "attrs struct<client:string, client_version:string, retries:int, sampled:boolean>, "
    "tags array<string>, payload string"
)

ACCOUNTS = (
    "account_id bigint, account_name string, email string, plan string, country string, "
    "currency string, parent_account_id bigint, credit_limit decimal(18,2), status string, "
    "created_at timestamp"
)

ACCOUNT_CHANGES = (
    "change_id bigint, account_id bigint, op string, seq bigint, changed_at timestamp, "
    "received_at timestamp, account_name string, email string, plan string, country string, "
    "currency string, parent_account_id bigint, credit_limit decimal(18,2), status string"
)

PRICE_BOOK = (
    "price_id bigint, meter string, plan string, currency string, effective_from timestamp, "
    "unit_price decimal(18,6)"
)

OUTAGES = (
    "outage_id bigint, region string, meter string, started_at timestamp, ended_at timestamp, "
    "severity string, note string"
)

REGION = ("r_regionkey int, r_name string")
NATION = ("n_nationkey int, n_name string, n_regionkey int")
CUSTOMER = (
    "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
)
SUPPLIER = (
    "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double"
)
PART = (
    "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
    "p_retailprice double"
)
ORDERS = (
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string"
)
LINEITEM = (
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
    "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
    "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
)
EVENTS = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
    "props string"
)
EMBEDDINGS = ("vec_id bigint, embedding array<float>, label int")
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
PAGES = "page_id bigint, url string, html string"

SCHEMAS: dict[str, str] = {
    "meter_events": METER_EVENTS,
    "accounts": ACCOUNTS,
    "account_changes": ACCOUNT_CHANGES,
    "price_book": PRICE_BOOK,
    "outages": OUTAGES,
    "region": REGION,
    "nation": NATION,
    "customer": CUSTOMER,
    "supplier": SUPPLIER,
    "part": PART,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "events": EVENTS,
    "embeddings": EMBEDDINGS,
    "documents": DOCUMENTS,
    "labels": LABELS,
    "pages": PAGES,
}
