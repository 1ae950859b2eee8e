"""Allow and block rules on URLs, matched by hashes of host suffixes and path prefixes.

Every distinct URL is expanded into the expressions that a rule could be
written as: each host suffix at a label border, joined with each prefix of the
path whose length some rule has.  Expressions meet rules on a short prefix of
their SHA-256; the full digest then confirms the match.  Of several matching
rules the longest wins (then the one with the longer host).

NULL URLs and URLs without ``://`` have an empty host and path and match no
rule.  URLs that match no rule get the default verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.llm.shared import let

PREFIX_DIGITS = 8  # hex digits of a digest that rules and expressions are joined on

Rule = tuple[str, str, str]  # verdict, host, path prefix


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def expressions(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Host suffixes joined with path prefixes of the given lengths, as an array of strings."""
    def of_labels(labels: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths])
    return F.flatten(F.transform(
        let(F.split(host, r"\."), of_labels),
        lambda suffix: F.transform(F.filter(prefixes, lambda p: p.isNotNull()), lambda p: F.concat(suffix, F.lit("\n"), p))))


def judge(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page; ``rule`` is NULL where none matches."""
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    urls = pages.select(pages["page_id"], pages["url"].cast("string").alias("url"))
    if not rules:
        return urls.select("page_id", host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("rule"),
                           F.lit(default).alias("verdict"))
    listed = (spark.createDataFrame(list(rules), "verdict string, rule_host string, rule_path string")
              .withColumn("digest", F.sha2(F.concat("rule_host", F.lit("\n"), "rule_path"), 256))
              .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)))
    lengths = sorted({len(p) for _, _, p in rules})
    met = (urls.select("url").where(F.col("url").isNotNull()).distinct()
           .select("url", host.alias("host"), path.alias("path")).where(F.col("host") != "")
           .select("url", F.explode(expressions(F.col("host"), F.col("path"), lengths)).alias("expression"))
           .select("url", F.sha2("expression", 256).alias("full"))
           .withColumn("short", F.substring("full", 1, PREFIX_DIGITS))
           .join(listed, "short").where(F.col("full") == F.col("digest")))
    rule = F.concat("rule_host", "rule_path")
    best = met.groupBy("url").agg(F.max(F.struct(
        F.length(rule).alias("length"), F.length("rule_host").alias("host_length"), rule.alias("rule"),
        F.col("verdict").alias("verdict"))).alias("best"))
    return (urls.join(best, "url", "left")
            .select("page_id", host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
