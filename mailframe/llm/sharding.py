"""Shards of near equal size by a k-d tree over document metadata.

The tree starts with all documents.  Each node is split along its widest
dimension (text size, source, language, document id; each scaled to the range
it has over all documents) at a weighted quantile of the bytes, so that both
sides hold their share of the shards, until every leaf is one shard.

A quantile is found with two sums over 4,096 cells each: first over the
dimension's values, then, inside the one cell that holds the border, over a
hash of the document.  Equal values, one huge source for example, can so be
split anywhere.  The driver sees a few numbers for each node, never documents.

NULL texts have no bytes; NULL metadata sorts first.  Repeated rows are shared
out like any others, but equal rows with equal ids stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.llm.shared import cut, slots

ROW_BYTES = 8
CELLS = 4096
DIMENSIONS = 4


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, d0..d3, mix): sizes and the coordinates of each document in [0, 1]."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))

    def ordinal(name: str) -> Column:  # the first six bytes, in order
        return F.conv(F.rpad(F.substring(F.hex(F.coalesce(docs[name].cast("string"), F.lit(""))), 1, 12), 12, "0"),
                      16, 10).cast("double")
    rows = cut(docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), ordinal("source").alias("s"), ordinal("lang").alias("l")))
    rows = rows.select("doc_id", "size", "text_crc32", F.log("size").alias("v0"), F.col("s").alias("v1"),
                       F.col("l").alias("v2"), F.coalesce("doc_id", F.lit(0)).cast("double").alias("v3"))
    spans = rows.agg(*[f(f"v{i}").alias(f"{n}{i}") for i in range(DIMENSIONS) for n, f in (("lo", F.min), ("hi", F.max))]).first()
    scaled = []
    for i in range(DIMENSIONS):
        low, high = spans[f"lo{i}"] or 0.0, spans[f"hi{i}"] or 0.0
        scaled.append(((F.col(f"v{i}") - low) / (high - low) if high > low else F.lit(0.0)).alias(f"d{i}"))
    return rows.select("doc_id", "size", "text_crc32", *scaled,
                       F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(CELLS)).alias("mix"))


def cell(dimension: Column, low: Column, high: Column) -> Column:
    """The dimension's cell inside its node, from 0 to CELLS - 1."""
    return F.when(high > low, F.least(F.floor((dimension - low) / (high - low) * CELLS), F.lit(CELLS - 1))).otherwise(0)


def _border(cells: DataFrame, key: str) -> dict[int, tuple[int, float]]:
    """For each node the first cell at which the bytes reach ``want``, and what is still wanted of it."""
    upto = Window.partitionBy("node").orderBy(key)
    summed = cells.withColumn("upto", F.sum("bytes").over(upto)).where(F.col("upto") >= F.col("want"))
    firsts = summed.groupBy("node").agg(F.min(F.struct(key, (F.col("want") - F.col("upto") + F.col("bytes")).alias("rest"))).alias("b"))
    return {r["node"]: (r["b"][key], r["b"]["rest"]) for r in firsts.collect()}


def assign(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): every document in one of ``shards`` shards of near equal bytes."""
    rows = measured(docs).withColumn("node", F.lit(0))
    open_nodes, leaves, made = {0: (0, shards)}, {}, 1  # node: its first shard, and how many it has
    while True:
        leaves |= {n: first for n, (first, count) in open_nodes.items() if count == 1}
        open_nodes = {n: x for n, x in open_nodes.items() if x[1] > 1}
        if not open_nodes:
            break
        held = rows.where(F.col("node").isin(list(open_nodes)))
        stats = held.groupBy("node").agg(F.sum("size").alias("bytes"), *[
            f(f"d{i}").alias(f"{n}{i}") for i in range(DIMENSIONS) for n, f in (("lo", F.min), ("hi", F.max))]).collect()
        split: dict[int, tuple[int, float, float, float]] = {}
        for r in stats:
            widest = max(range(DIMENSIONS), key=lambda i: r[f"hi{i}"] - r[f"lo{i}"])
            count = open_nodes[r["node"]][1]
            split[r["node"]] = widest, r[f"lo{widest}"], r[f"hi{widest}"], r["bytes"] * (count // 2) / count

        def pick(of: dict[int, Column]) -> Column:
            out = F.lit(None)
            for n, value in of.items():
                out = F.when(F.col("node") == n, value).otherwise(out)
            return out

        place = pick({n: cell(F.col(f"d{i}"), F.lit(lo), F.lit(hi)) for n, (i, lo, hi, _) in split.items()}).cast("int")
        coarse = (held.select("node", place.alias("cell"), "size").groupBy("node", "cell").agg(F.sum("size").alias("bytes"))
                  .withColumn("want", pick({n: F.lit(x[3]) for n, x in split.items()}).cast("double")))
        borders = _border(coarse, "cell")
        fine = (held.where(place == pick({n: F.lit(c) for n, (c, _) in borders.items()})).groupBy("node", "mix")
                .agg(F.sum("size").alias("bytes"))
                .withColumn("want", pick({n: F.lit(float(w)) for n, (_, w) in borders.items()}).cast("double")))
        inside = _border(fine, "mix") if borders else {}
        after, branch = {}, F.col("node")
        for n, (first, count) in open_nodes.items():
            left, right = made, made + 1
            made += 2
            after |= {left: (first, count // 2), right: (first + count // 2, count - count // 2)}
            if n in split:
                i, lo, hi, _ = split[n]
                at, mix = cell(F.col(f"d{i}"), F.lit(lo), F.lit(hi)), inside[n][0]
                goes_left = (at < borders[n][0]) | ((at == borders[n][0]) & (F.col("mix") <= mix))
                branch = F.when(F.col("node") == n, F.when(goes_left, left).otherwise(right)).otherwise(branch)
        rows, open_nodes = cut(rows.withColumn("node", branch)), after
    shard = F.lit(None)
    for n, s in leaves.items():
        shard = F.when(F.col("node") == n, s).otherwise(shard)
    placed = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"))
    return slots(placed, ["shard"], ["doc_id", "text_crc32"], "slot")
