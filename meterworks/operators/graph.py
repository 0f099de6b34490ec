"""Graph operators on DataFrames: connected components and parent chains.

Both iterate joins and aggregations until nothing changes, in rounds that
grow with the logarithm of the longest chain, not with the row count.
Every round's result is cut from its lineage with a reliable
``checkpoint()`` into the session's checkpoint folder, so plans stay small
and a lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.session import shared_dir


def link_components(links: DataFrame, a_col: str, b_col: str) -> DataFrame:
    """Connected components of an undirected graph given as rows of links.

    Returns (``node``, ``component``) for every node that some link joins to
    another node; ``component`` is the smallest node reachable.  Null ends
    and links of a node to itself join nothing.

    Each round first hangs every node's larger neighbours on its smallest
    one, then does the same with its smaller neighbours.  Chains halve per
    round, the number of links never grows, and the minimums are folded
    before any shuffle, so a node with very many links needs no task of its
    own.  The links end as stars around each component's smallest node.
    """
    shared_dir(links.sparkSession)
    stars = (
        links.select(F.greatest(a_col, b_col).alias("u"), F.least(a_col, b_col).alias("v"))
        .where(F.col(a_col).isNotNull() & F.col(b_col).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = stars.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))
        ).first()
        if state == seen or state[0] == 0:
            return (
                stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
                .unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")))
                .distinct()
            )
        seen = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hung = _hang(both, F.col("v") > F.col("u"))
        stars = _hang(hung, F.col("v") < F.col("u"), keep_owner=True).checkpoint()


def _hang(links: DataFrame, moved: Column, keep_owner: bool = False) -> DataFrame:
    """Link each node's ``moved`` neighbours to the smallest of the node and its neighbours."""
    smallest = links.groupBy("u").agg(F.min("v").alias("_v")).select("u", F.least("u", "_v").alias("m"))
    out = links.join(smallest, "u").where(moved).select(F.col("v").alias("u"), F.col("m").alias("v"))
    if keep_owner:
        out = out.unionByName(smallest.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(memberships: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``memberships`` has one row per (node, key): nodes sharing a key are
    linked.  Nodes that share no key are not in the output (callers add them
    as singletons).  Each key links its nodes to its smallest one, so a key
    shared by very many nodes gives as many links as it has nodes.
    """
    rows = memberships.select(F.col(node_col).alias("_n"), F.col(key_col).alias("_k")).where(
        F.col("_k").isNotNull()
    )
    first = rows.groupBy("_k").agg(F.min("_n").alias("_m"))
    return link_components(rows.join(first, "_k"), "_n", "_m").select(
        F.col("node").alias(node_col), "component"
    )


def parent_chains(nodes: DataFrame, node_col: str, parent_col: str, max_rounds: int = 64) -> DataFrame:
    """Walk every node's chain of parents.

    A chain follows parent links until a null parent, a parent that is not a
    node, or a node already on the chain (a cycle).  Returns one row per
    node with ``chain``, the node ids from the node itself to its root.

    Pointer doubling: after round k every unfinished chain holds 2**k nodes
    and names the node it continues from.  A round appends that node's own
    chain, cut before the first node already on this chain, so chains double
    in length and the number of rounds grows with log2 of the deepest
    chain, not its depth.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    base = nodes.select(F.col(node_col).alias("_n"), F.col(parent_col).alias("_p"))
    known = base.select(F.col("_n").alias("_k"))
    state = (
        base.join(known, base["_p"] == known["_k"], "left")
        .select(
            "_n",
            F.array(F.col("_n")).alias("chain"),
            F.when(F.col("_k").isNotNull() & (F.col("_k") != F.col("_n")), F.col("_k")).alias("_next"),
        )
        .checkpoint()
    )
    for _ in range(max_rounds):
        if state.where(F.col("_next").isNotNull()).limit(1).count() == 0:
            break
        other = state.select(
            F.col("_n").alias("_on"), F.col("chain").alias("_oc"), F.col("_next").alias("_onext")
        )
        open_rows = state.where(F.col("_next").isNotNull()).join(other, F.col("_next") == F.col("_on"))
        # 0-based position of the first node of the appended chain that is
        # already on this chain; null when there is none.
        repeats = F.filter(
            F.transform("_oc", lambda e, i: F.when(F.array_contains(F.col("chain"), e), i)),
            lambda i: i.isNotNull(),
        )
        cut = F.try_element_at(repeats, F.lit(1))
        grown = F.when(cut.isNull(), F.concat("chain", "_oc")).otherwise(
            F.concat(F.col("chain"), F.slice("_oc", 1, cut))
        )
        # New names only: a later select item naming "chain" would bind to an
        # earlier alias of the same select (lateral column aliases).
        extended = open_rows.select("_n", grown.alias("_grown"), "_onext", cut.alias("_cut")).select(
            "_n",
            F.col("_grown").alias("chain"),
            F.when(
                F.col("_cut").isNull()
                & F.col("_onext").isNotNull()
                & ~F.array_contains(F.col("_grown"), F.col("_onext")),
                F.col("_onext"),
            ).alias("_next"),
        )
        state = state.where(F.col("_next").isNull()).unionByName(extended).checkpoint()
    else:
        raise RuntimeError("parent chains did not finish within max_rounds")
    return state.select(F.col("_n").alias(node_col), "chain")
