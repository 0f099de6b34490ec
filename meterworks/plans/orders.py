"""Queries over the order / line-item star schema.

Money is cast to decimals before arithmetic so sums are exact and do not
depend on partitioning.  Dimension tables (nation, region, supplier,
customer, part) are joined through Catalyst's size-checked broadcast; fact
joins (lineitem to orders) shuffle on the order key, after filters and
column pruning have reached the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.operators.ranking import descending_ranks
from meterworks.functions.money import as_price, discounted, charged, exact_sum, mean_as_double
from meterworks.sources.tables import read_table

YEAR_1996 = ("1996-01-01 00:00:00", "1997-01-01 00:00:00")


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def _in_range(col: str, bounds: tuple[str, str]):
    lo, hi = bounds
    return (F.col(col) >= F.lit(lo).cast("timestamp_ntz")) & (
        F.col(col) < F.lit(hi).cast("timestamp_ntz")
    )


def revenue_by_nation_1996(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count and discounted revenue of 1996 orders per customer nation."""
    lineitem, orders, customer, nation = _tables(
        spark, base_dir, "lineitem", "orders", "customer", "nation"
    )
    o = orders.where(_in_range("o_orderdate", YEAR_1996)).select("o_orderkey", "o_custkey")
    return (
        lineitem.select("l_orderkey", "l_extendedprice", "l_discount")
        .join(o, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
        .join(nation.select("n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey"))
        .groupBy("n_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            exact_sum(discounted(), 4).cast("double").alias("revenue"),
        )
    )


REVENUE_BY_NATION_1996_SQL = """
SELECT n_name, count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
WHERE o_orderdate >= TIMESTAMP '1996-01-01 00:00:00' AND o_orderdate < TIMESTAMP '1997-01-01 00:00:00'
GROUP BY n_name
"""


def pricing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pricing summary per return flag and line status over all line items."""
    (lineitem,) = _tables(spark, base_dir, "lineitem")
    qty = as_price("l_quantity")
    price = as_price("l_extendedprice")
    disc = F.col("l_discount").cast("decimal(4,2)")
    agg = lineitem.groupBy("l_returnflag", "l_linestatus").agg(
        exact_sum(qty, 2).alias("_qty"),
        exact_sum(price, 2).alias("_price"),
        exact_sum(discounted(), 4).alias("_disc_price"),
        exact_sum(charged(), 6).alias("_charge"),
        exact_sum(disc, 2).alias("_disc"),
        F.count(F.lit(1)).alias("count_order"),
    )
    n = F.col("count_order")
    return agg.select(
        "l_returnflag",
        "l_linestatus",
        F.col("_qty").cast("double").alias("sum_qty"),
        F.col("_price").cast("double").alias("sum_base_price"),
        F.col("_disc_price").cast("double").alias("sum_disc_price"),
        F.col("_charge").cast("double").alias("sum_charge"),
        mean_as_double(F.col("_qty"), n).alias("avg_qty"),
        mean_as_double(F.col("_price"), n).alias("avg_price"),
        mean_as_double(F.col("_disc"), n).alias("avg_disc"),
        "count_order",
    )


PRICING_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus,
  CAST(sum(CAST(l_quantity AS DECIMAL(18,2))) AS DOUBLE) AS sum_qty,
  CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) AS sum_base_price,
  CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS sum_disc_price,
  CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2))) * (1 + CAST(l_tax AS DECIMAL(4,2)))) AS DOUBLE) AS sum_charge,
  CAST(sum(CAST(l_quantity AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_qty,
  CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_price,
  CAST(sum(CAST(l_discount AS DECIMAL(4,2))) AS DOUBLE) / count(*) AS avg_disc,
  count(*) AS count_order
FROM lineitem GROUP BY l_returnflag, l_linestatus
"""


def revenue_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue for the grouping sets (flag, status), (flag), (ship year), ()."""
    (lineitem,) = _tables(spark, base_dir, "lineitem")
    li = lineitem.select(
        "l_returnflag",
        "l_linestatus",
        F.year("l_shipdate").alias("ship_year"),
        discounted().alias("_rev"),
    )
    cols = ["l_returnflag", "l_linestatus", "ship_year"]
    grouped = li.groupingSets(
        [["l_returnflag", "l_linestatus"], ["l_returnflag"], ["ship_year"], []], *cols
    ).agg(
        F.grouping_id(*cols).alias("_gid"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("_rev").cast("decimal(38,4)").alias("revenue"),
    )
    # grouping_id bits (flag, status, year) -> set number 0..3
    set_no = (
        F.when(F.col("_gid") == 1, 0)
        .when(F.col("_gid") == 3, 1)
        .when(F.col("_gid") == 6, 2)
        .otherwise(3)
    )
    return grouped.select(
        "l_returnflag", "l_linestatus", "ship_year",
        set_no.cast("int").alias("grouping_id"), "n_lines", "revenue",
    )


REVENUE_GROUPING_SETS_SQL = """
SELECT l_returnflag, l_linestatus, ship_year,
  CAST(CASE grouping(l_returnflag, l_linestatus, ship_year)
         WHEN 1 THEN 0 WHEN 3 THEN 1 WHEN 6 THEN 2 ELSE 3 END AS INTEGER) AS grouping_id,
  count(*) AS n_lines,
  CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DECIMAL(38,4)) AS revenue
FROM (SELECT *, CAST(year(l_shipdate) AS INTEGER) AS ship_year FROM lineitem) t
GROUP BY GROUPING SETS ((l_returnflag, l_linestatus), (l_returnflag), (ship_year), ())
"""


def customer_order_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: order count, total and mean order value, first and last order."""
    customer, orders = _tables(spark, base_dir, "customer", "orders")
    per_cust = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("_n"),
        exact_sum(as_price("o_totalprice"), 2).alias("total_price"),
        F.min("o_orderdate").alias("first_order"),
        F.max("o_orderdate").alias("last_order"),
    )
    joined = customer.select("c_custkey").join(
        per_cust, F.col("c_custkey") == F.col("o_custkey"), "left"
    )
    return joined.select(
        "c_custkey",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("orders"),
        "total_price",
        mean_as_double(F.col("total_price"), F.col("_n")).alias("avg_price"),
        "first_order",
        "last_order",
    )


CUSTOMER_ORDER_STATS_SQL = """
SELECT c_custkey, count(o_orderkey) AS orders,
  CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_price,
  CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) / CAST(nullif(count(o_orderkey), 0) AS DOUBLE) AS avg_price,
  min(o_orderdate) AS first_order, max(o_orderdate) AS last_order
FROM customer LEFT JOIN orders ON o_custkey = c_custkey
GROUP BY c_custkey
"""


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anti join: orders that have no line item."""
    orders, lineitem = _tables(spark, base_dir, "orders", "lineitem")
    return orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice").join(
        lineitem.select("l_orderkey"), F.col("o_orderkey") == F.col("l_orderkey"), "left_anti"
    )


ORDERS_WITHOUT_LINES_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice FROM orders
WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
"""


def customers_with_urgent_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Semi join: customers with at least one 1-URGENT order, and how many."""
    customer, orders = _tables(spark, base_dir, "customer", "orders")
    urgent = (
        orders.where(F.col("o_orderpriority") == "1-URGENT")
        .groupBy("o_custkey")
        .agg(F.count(F.lit(1)).alias("urgent_orders"))
    )
    return customer.select("c_custkey", "c_name", "c_mktsegment").join(
        urgent, F.col("c_custkey") == F.col("o_custkey")
    ).select("c_custkey", "c_name", "c_mktsegment", "urgent_orders")


CUSTOMERS_WITH_URGENT_ORDERS_SQL = """
SELECT c_custkey, c_name, c_mktsegment, count(*) AS urgent_orders
FROM customer JOIN orders ON o_custkey = c_custkey
WHERE o_orderpriority = '1-URGENT'
GROUP BY c_custkey, c_name, c_mktsegment
"""


def order_line_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left outer join: every order with its line count and revenue."""
    orders, lineitem = _tables(spark, base_dir, "orders", "lineitem")
    per_order = lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum(discounted(), 4).alias("_rev")
    )
    return orders.select("o_orderkey", "o_orderdate").join(
        per_order, F.col("o_orderkey") == F.col("l_orderkey"), "left"
    ).select(
        "o_orderkey",
        "o_orderdate",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("_rev", F.lit(0).cast("decimal(38,4)")).alias("revenue"),
    )


ORDER_LINE_TOTALS_SQL = """
SELECT o_orderkey, o_orderdate, count(l_orderkey) AS n_lines,
  CAST(coalesce(sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))), 0) AS DECIMAL(38,4)) AS revenue
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY o_orderkey, o_orderdate
"""


def local_supplier_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per nation from lines whose customer and supplier share the nation."""
    lineitem, orders, customer, supplier, nation, region = _tables(
        spark, base_dir, "lineitem", "orders", "customer", "supplier", "nation", "region"
    )
    return (
        lineitem.select("l_orderkey", "l_suppkey", "l_extendedprice", "l_discount")
        .join(orders.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
        .join(
            supplier.select("s_suppkey", "s_nationkey"),
            (F.col("l_suppkey") == F.col("s_suppkey")) & (F.col("c_nationkey") == F.col("s_nationkey")),
        )
        .join(nation.select("n_nationkey", "n_name", "n_regionkey"), F.col("s_nationkey") == F.col("n_nationkey"))
        .join(region.select("r_regionkey", "r_name"), F.col("n_regionkey") == F.col("r_regionkey"))
        .groupBy("r_name", "n_name")
        .agg(F.count(F.lit(1)).alias("n_lines"), exact_sum(discounted(), 4).alias("revenue"))
    )


LOCAL_SUPPLIER_REVENUE_SQL = """
SELECT r_name, n_name, count(*) AS n_lines,
  CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DECIMAL(38,4)) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN supplier ON l_suppkey = s_suppkey AND c_nationkey = s_nationkey
JOIN nation ON s_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY r_name, n_name
"""


def part_price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Theta join: line items priced more than half away from the part's list price."""
    lineitem, part = _tables(spark, base_dir, "lineitem", "part")
    li = lineitem.where(F.col("l_quantity").isNotNull() & (F.col("l_quantity") != 0)).select(
        "l_orderkey", "l_linenumber", "l_partkey",
        (F.col("l_extendedprice") / F.col("l_quantity")).alias("unit_price"),
    )
    p = part.select("p_partkey", "p_brand", "p_retailprice")
    return (
        li.join(p, F.col("l_partkey") == F.col("p_partkey"))
        .where(
            (F.col("unit_price") > F.lit(1.5) * F.col("p_retailprice"))
            | (F.col("unit_price") < F.lit(0.5) * F.col("p_retailprice"))
        )
        .select(
            "l_orderkey", "l_linenumber", "l_partkey", "p_brand", "unit_price", "p_retailprice",
            F.try_divide(F.col("unit_price"), F.col("p_retailprice")).alias("ratio"),
        )
    )


PART_PRICE_OUTLIERS_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, p_brand, unit_price, p_retailprice,
       unit_price / nullif(p_retailprice, 0) AS ratio
FROM (SELECT *, l_extendedprice / l_quantity AS unit_price FROM lineitem
      WHERE l_quantity IS NOT NULL AND l_quantity <> 0) l
JOIN part ON l_partkey = p_partkey
WHERE unit_price > 1.5 * p_retailprice OR unit_price < 0.5 * p_retailprice
"""


def open_urgent_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter and project: open 1-URGENT / 2-HIGH orders above 100000."""
    (orders,) = _tables(spark, base_dir, "orders")
    return orders.where(
        (F.col("o_orderstatus") == "O")
        & F.col("o_orderpriority").isin("1-URGENT", "2-HIGH")
        & (F.col("o_totalprice") > 100000)
    ).select(
        "o_orderkey", "o_custkey", "o_orderpriority", "o_totalprice",
        F.to_date("o_orderdate").alias("order_date"),
    )


OPEN_URGENT_ORDERS_SQL = """
SELECT o_orderkey, o_custkey, o_orderpriority, o_totalprice, CAST(o_orderdate AS DATE) AS order_date
FROM orders
WHERE o_orderstatus = 'O' AND o_orderpriority IN ('1-URGENT', '2-HIGH') AND o_totalprice > 100000
"""


def party_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and suppliers in one directory with nation and region names."""
    customer, supplier, nation, region = _tables(spark, base_dir, "customer", "supplier", "nation", "region")
    parties = customer.select(
        F.lit("customer").alias("party_type"),
        F.col("c_custkey").alias("party_key"),
        F.col("c_name").alias("name"),
        F.col("c_acctbal").alias("balance"),
        F.col("c_nationkey").alias("nationkey"),
    ).unionByName(
        supplier.select(
            F.lit("supplier").alias("party_type"),
            F.col("s_suppkey").alias("party_key"),
            F.col("s_name").alias("name"),
            F.col("s_acctbal").alias("balance"),
            F.col("s_nationkey").alias("nationkey"),
        )
    )
    geo = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left").select(
        "n_nationkey", "n_name", "r_name"
    )
    return parties.join(geo, F.col("nationkey") == F.col("n_nationkey"), "left").select(
        "party_type", "party_key", "name", "balance", "n_name", "r_name"
    )


PARTY_DIRECTORY_SQL = """
SELECT p.party_type, p.party_key, p.name, p.balance, n.n_name, r.r_name
FROM (
  SELECT 'customer' AS party_type, c_custkey AS party_key, c_name AS name, c_acctbal AS balance, c_nationkey AS nk FROM customer
  UNION ALL
  SELECT 'supplier', s_suppkey, s_name, s_acctbal, s_nationkey FROM supplier
) p
LEFT JOIN nation n ON p.nk = n.n_nationkey
LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
"""


def _in_year(year: int):
    return _in_range("o_orderdate", (f"{year}-01-01", f"{year + 1}-01-01"))


def _custkeys_in_year(orders: DataFrame, year: int) -> DataFrame:
    return orders.where(_in_year(year)).select("o_custkey")


def repeat_customers_1996_1997(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set intersection: customers with orders in both 1996 and 1997."""
    (orders,) = _tables(spark, base_dir, "orders")
    return _custkeys_in_year(orders, 1996).intersect(_custkeys_in_year(orders, 1997))


REPEAT_CUSTOMERS_1996_1997_SQL = """
SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1996
INTERSECT
SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1997
"""


def lapsed_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set difference: customers who ordered in 1996 but not in 1997."""
    (orders,) = _tables(spark, base_dir, "orders")
    last_1996 = (
        orders.where(_in_year(1996))
        .groupBy("o_custkey")
        .agg(F.max("o_orderdate").alias("last_1996_order"))
    )
    in_1997 = _custkeys_in_year(orders, 1997)
    # NULL keys are equal in set difference; null-safe anti join keeps that.
    return last_1996.join(
        in_1997.withColumnRenamed("o_custkey", "_k"),
        last_1996["o_custkey"].eqNullSafe(F.col("_k")),
        "left_anti",
    )


LAPSED_CUSTOMERS_SQL = """
SELECT o_custkey, max(o_orderdate) AS last_1996_order FROM orders
WHERE year(o_orderdate) = 1996
  AND o_custkey NOT IN (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1997 AND o_custkey IS NOT NULL)
GROUP BY o_custkey
"""


def rank_customers_in_nation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank customers within their nation by 1996 order value."""
    customer, orders, nation = _tables(spark, base_dir, "customer", "orders", "nation")
    spend = (
        orders.where(_in_range("o_orderdate", YEAR_1996))
        .groupBy("o_custkey")
        .agg(exact_sum(as_price("o_totalprice"), 2).alias("spend"))
    )
    base = (
        spend.join(customer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
        .join(nation.select("n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .select("n_name", "c_custkey", "c_nationkey", "spend")
    )
    # A nation holds a large share of all customers, so ranks are computed
    # by value slices rather than one sorted window per nation.
    ranked = descending_ranks(base, ["c_nationkey"], "spend", size_col="_n")
    n = F.col("_n")
    return ranked.select(
        "n_name",
        "c_custkey",
        "spend",
        "rnk",
        "dense_rnk",
        F.when(n > 1, (F.col("rnk") - 1).cast("double") / (n - 1).cast("double")).otherwise(F.lit(0.0)).alias("pct"),
    )


RANK_CUSTOMERS_IN_NATION_SQL = """
WITH spend AS (
  SELECT o_custkey, CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS spend
  FROM orders
  WHERE o_orderdate >= TIMESTAMP '1996-01-01' AND o_orderdate < TIMESTAMP '1997-01-01'
  GROUP BY o_custkey
)
SELECT n_name, c_custkey, spend,
  CAST(rank() OVER w AS INTEGER) AS rnk,
  CAST(dense_rank() OVER w AS INTEGER) AS dense_rnk,
  CASE WHEN count(*) OVER (PARTITION BY c_nationkey) > 1
       THEN CAST(rank() OVER w - 1 AS DOUBLE) / CAST(count(*) OVER (PARTITION BY c_nationkey) - 1 AS DOUBLE)
       ELSE 0.0 END AS pct
FROM spend JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
WINDOW w AS (PARTITION BY c_nationkey ORDER BY spend DESC)
"""


def top_parts_per_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three parts per brand by revenue, every part tied at third kept."""
    lineitem, part = _tables(spark, base_dir, "lineitem", "part")
    per_part = lineitem.groupBy("l_partkey").agg(exact_sum(discounted(), 4).alias("revenue"))
    ranked = per_part.join(
        part.select("p_partkey", "p_brand", "p_name"), F.col("l_partkey") == F.col("p_partkey")
    ).withColumn(
        "rnk", F.rank().over(Window.partitionBy("p_brand").orderBy(F.col("revenue").desc())).cast("int")
    )
    return ranked.where(F.col("rnk") <= 3).select("p_brand", "p_partkey", "p_name", "revenue", "rnk")


TOP_PARTS_PER_BRAND_SQL = """
SELECT p_brand, p_partkey, p_name, revenue, rnk FROM (
  SELECT p_brand, p_partkey, p_name, revenue,
         CAST(rank() OVER (PARTITION BY p_brand ORDER BY revenue DESC) AS INTEGER) AS rnk
  FROM (SELECT l_partkey,
          CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DECIMAL(38,4)) AS revenue
        FROM lineitem GROUP BY l_partkey) r
  JOIN part ON l_partkey = p_partkey
) t WHERE rnk <= 3
"""


def monthly_revenue_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order revenue per calendar month with change against the previous month."""
    (orders,) = _tables(spark, base_dir, "orders")
    monthly = (
        orders.where(F.col("o_orderdate").isNotNull())
        .groupBy(F.trunc(F.to_date("o_orderdate"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum(as_price("o_totalprice"), 2).alias("_rev"))
    )
    # The calendar of months spans first to last month: a few hundred rows
    # at most, so it is generated by Spark from the two bounds.
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    filled = calendar.join(monthly, "month", "left").select(
        "month",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("_rev", F.lit(0).cast("decimal(38,2)")).alias("revenue"),
    )
    # A single, tiny series (one row per month) ordered over all months.
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return filled.withColumn("prev_revenue", prev).withColumn(
        "growth",
        F.when(
            F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
            (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
        ),
    )


MONTHLY_REVENUE_GROWTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, count(*) AS n,
         sum(CAST(o_totalprice AS DECIMAL(18,2))) AS rev
  FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m
), f AS (
  SELECT cal.month, coalesce(n, 0) AS orders, CAST(coalesce(rev, 0) AS DECIMAL(38,2)) AS revenue
  FROM cal LEFT JOIN m USING (month)
)
SELECT month, orders, revenue, lag(revenue) OVER (ORDER BY month) AS prev_revenue,
  CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DOUBLE)
    / CAST(nullif(lag(revenue) OVER (ORDER BY month), 0) AS DOUBLE) AS growth
FROM f
"""


def top_orders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k orders with the highest total price (ties by order key)."""
    (orders,) = _tables(spark, base_dir, "orders")
    # orderBy + limit plans as TakeOrderedAndProject: a per-partition top-k
    # then one merge of k rows per partition, never a full sort.
    top = orders.orderBy(F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc()).limit(k)
    w = Window.orderBy(F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("pos"),
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate",
    )


TOP_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS INTEGER) AS pos,
       o_orderkey, o_custkey, o_totalprice, o_orderdate
FROM orders ORDER BY o_totalprice DESC NULLS LAST, o_orderkey LIMIT 10
"""
