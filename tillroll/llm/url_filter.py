"""Matches URLs against listed sites and folders.

A rule is a host and the beginning of a path. Every URL has a few keys, one for
each parent domain and rule-length beginning of its path. A blocked Bloom filter
of the rules passes the few keys that may be listed to an exact join, which
removes the false positives. All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has a block of 64 bits for at most this many rules.
RULES_PER_BLOCK = 4
KEY_BITS = 4
#: Filters of up to 2**SENT_BITS blocks, about 100 MB, are sent to all executors.
SENT_BITS = 21


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bloom(df: DataFrame, block_bits: int) -> DataFrame:
    """Adds the key's block and its bits within that block."""
    mask = F.lit(0).cast("long")
    for i in range(KEY_BITS):
        mask = mask.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {40 + 6 * i}) & 63 as int))"))
    return df.withColumn("code", F.xxhash64("rule_host", "rule_path")).select(
        *df.columns, F.col("code").bitwiseAND((1 << block_bits) - 1).alias("block"), mask.alias("bits"))


def possibly_listed(keys: DataFrame, listed: DataFrame, n_listed: int) -> DataFrame:
    """Rows of ``keys(rule_host, rule_path, ...)`` that a Bloom filter of ``listed`` passes: all listed ones, few others.

    The filter grows with the list. One too large to send to every executor is
    joined by block instead, in whichever way Spark finds best.
    """
    block_bits = min(40, math.ceil(math.log2(max(1, n_listed / RULES_PER_BLOCK))))
    blocks = _bloom(listed, block_bits).groupBy(F.col("block").alias("listed_block")).agg(F.bit_or("bits").alias("listed_bits"))
    return _bloom(keys, block_bits).join(
        F.broadcast(blocks) if block_bits <= SENT_BITS else blocks,
        F.expr("block = listed_block and (bits & listed_bits) = bits")).select(*keys.columns)


def match_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` for each distinct pair in ``urls(host, path)`` that a rule fits.

    ``rules(host, path, verdict)`` fit their host and its subdomains if the path
    begins with theirs. The longest rule wins, then the one with the longer
    host, then the first by text. Rules or URLs with a null part fit nothing.
    """
    listed = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict").where(
        "rule_host is not null and rule_path is not null")
    # As many different lengths as paths can be long, at most.
    n_listed, different = listed.agg(F.count("*"), F.sort_array(F.collect_set(F.length("rule_path")))).first()
    lengths = F.array(*map(F.lit, different)).cast("array<int>")
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.expr("path").substr(F.lit(1), n))
    keys = (urls.select("host", "path").where("host is not null and path is not null").distinct()
            .select("host", "path", F.explode(hosts).alias("rule_host"))
            .select("*", F.explode(folders).alias("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule), F.length("rule_host"))
    found = possibly_listed(keys, listed, n_listed).join(listed, ["rule_host", "rule_path"]).withColumn("rank", rank).withColumn("rule", rule)
    best = found.groupBy("host", "path").agg(F.max(F.struct("rank", "rule", "verdict")).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    A URL that no rule fits, a null one included, has a null rule and the verdict ``otherwise``.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return parts.join(match_urls(parts, rules), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
