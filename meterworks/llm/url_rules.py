"""Allow and block rules for urls, joined by sorting.

A host is written back to front (``com.example.www.``), so a rule's host
covers one interval of keys, and intervals nest or lie apart.  Pages and
rules are sorted together; one pass over each part keeps the stack of rules
whose interval is still open.  Rules opened in an earlier part enclose the
part's first key, so they are looked up once a part.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.sources.sinks import materialise
from meterworks.sources.tables import read_table

# Host, path and verdict of each rule.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, A to Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """A host's labels back to front, each closed by a dot: subdomains share the prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pass over sorted rules and pages; give each page the longest rule opened in this part.

    The stack holds, per open interval, its key, its rules by path and the
    lengths of these paths: only prefixes of such a length are looked up.
    """
    part, stack = TaskContext.get().partitionId(), []
    for batch in batches:
        found = []
        for key, host, path, verdict in zip(batch["key"], batch["host"], batch["path"], batch["verdict"]):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, set()))
                _, rules, lengths = stack[-1]
                lengths.add(len(path))
                rules[path] = max((len(host + path), host + path, verdict), rules.get(path, (0,)))
                found.append((None, None))
                continue
            fits = [rules[path[:n]] for _, rules, lengths in stack for n in lengths if path[:n] in rules]
            found.append(max(fits)[1:] if fits else (None, None))
        batch["part"] = part
        batch[["rule", "found"]] = pd.DataFrame(found, index=batch.index, columns=["rule", "found"], dtype=object)
        yield batch[batch["verdict"].isna()].drop(columns="verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Find each page's rule and verdict.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path``
    and ``verdict``.  A rule fits its host and all subdomains where the url's
    path starts with the rule's.  The longest rule (host and path) wins, of
    equally long ones the last in the alphabet, of contradicting ones
    ``block``.  Returns ``page_id``, ``host``, ``path``, ``rule`` (null
    without one) and ``verdict`` (then ``default``).
    """
    listed = rules.select(host_key(F.col("host")).alias("key"), "host", "path", "verdict")
    # Rules have no page_id, and pandas keeps long numbers exact only without nulls.
    asked = pages.select(F.col("page_id").cast("string").alias("page_id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    order = ["key", F.col("verdict").isNull(), "path", "page_id"]
    swept = materialise(
        asked.withColumn("key", host_key(F.col("host")))
        .unionByName(listed, allowMissingColumns=True)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(sweep, "page_id string, host string, path string, key string, part int, rule string, found string"),
        "urls",
    )
    # Rules opened in an earlier part: those of the first key's host and its parents.
    labels = F.split(F.rtrim("key", F.lit(".")), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    first = swept.groupBy("part").agg(F.min("key").alias("key")).select("part", F.explode(parents).alias("key"))
    rule = F.concat("host", "path")
    opened = materialise(
        first.join(listed, "key").groupBy("part").agg(
            F.collect_list(F.struct(F.length(rule).alias("n"), rule.alias("rule"), "verdict", "key", "path")).alias("open")
        ),
        "open_rules",
    )
    here = F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("n"), F.col("rule"), F.col("found").alias("verdict")))
    fits = F.filter("open", lambda r: F.startswith(F.col("key"), r["key"]) & F.startswith(F.col("path"), r["path"]))
    earlier = F.array_max(F.transform(fits, lambda r: F.struct(r["n"].alias("n"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    best = F.array_max(F.array(here, earlier))
    return swept.join(opened, "part", "left").select(
        F.col("page_id").cast("long").alias("page_id"), "host", "path", best["rule"].alias("rule"), F.coalesce(best["verdict"], F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's verdict under ``RULES``; pages without a rule are allowed."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, base_dir, "pages"), rules)
