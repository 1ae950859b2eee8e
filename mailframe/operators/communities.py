"""Groups of persons who mostly write to each other, by distributed modularity optimisation.

Each level starts with every node alone.  In a round, half of the nodes look at
the communities of their neighbours and move to the one where modularity gains
most; the other half moves in the next round, so that neighbours don't swap
places for ever.  When moves stop, each community becomes one node of a smaller
graph and the next level begins.  At last, communities that fall into parts
without a link between them are split, which only raises modularity.

A round joins the links with one narrow row per node and aggregates; the driver
reads one number per round.  Each round's rows are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.operators.graph import connected_components
from mailframe.session import written

LEAST_SHARE = 0.1  # of the nodes: fewer moves in two rounds end a level; the next levels mend the rest


def _cut(df: DataFrame) -> DataFrame:
    return written(df, "communities")


def undirected(edges: DataFrame) -> DataFrame:
    """(u, v, w) with u < v: messages between two different persons, both directions added."""
    return (edges.where(F.col("src") != F.col("dst"))
            .groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).agg(F.sum("messages").alias("w")))


def _gain(inside: Column, degree: Column, total: Column, twice: float) -> Column:
    return inside - degree * total / twice


def _round(arcs: DataFrame, places: DataFrame, twice: float, turn: int) -> DataFrame:
    """Places after one round; ``moved`` tells who moved."""
    totals = places.groupBy("place").agg(F.sum("degree").alias("total"))
    there = arcs.join(places.select(F.col("node").alias("other"), "place"), "other").select("node", "place", "w")
    own = places.select("node", "place", F.lit(0).cast("long").alias("w"))
    near = there.unionByName(own).groupBy("node", "place").agg(F.sum("w").alias("inside"))
    here = places.select("node", F.col("place").alias("now"), "degree")
    stays = F.col("place") == F.col("now")
    rated = near.join(here, "node").join(totals, "place").withColumn(
        "gain", _gain(F.col("inside"), F.col("degree"), F.col("total") - F.when(stays, F.col("degree")).otherwise(0), twice))
    chosen = rated.groupBy("node").agg(
        F.max(F.struct("gain", (-F.col("place")).alias("lowest"))).alias("best"), F.max(F.when(stays, F.col("gain"))).alias("kept"),
        F.first("now").alias("now"), F.first("degree").alias("degree"))
    # Half of the nodes may move, the other half in the next round
    may = F.pmod(F.xxhash64("node", F.lit(turn // 2)), F.lit(2)) == turn % 2
    moves = may & (F.col("best.gain") > F.col("kept") + 1e-9)
    return _cut(chosen.select("node", "degree", F.when(moves, -F.col("best.lowest")).otherwise(F.col("now")).alias("place"), moves.alias("moved")))


def _settled(arcs: DataFrame, nodes: DataFrame, twice: float, turn: int) -> tuple[DataFrame, bool, int]:
    """Where the nodes of one level end up, whether any moved, and the next round's number."""
    places = nodes.withColumn("place", F.col("node"))
    enough, before, ever = LEAST_SHARE * nodes.count(), None, False
    while True:
        places = _round(arcs, places.select("node", "degree", "place"), twice, turn)
        moved = places.where("moved").count()
        ever = ever or moved > 0
        turn += 1
        if before is not None and moved + before <= enough:
            return places, ever, turn
        before = moved


def communities(edges: DataFrame) -> DataFrame:
    """(person_id, community_id) of everyone with a link; ``edges`` are (src, dst, messages).

    A community is named after its smallest person_id and is connected by links
    between its members.
    """
    links = _cut(undirected(edges))
    twice = 2.0 * (links.agg(F.sum("w")).first()[0] or 0)
    ends = links.select(F.col("u").alias("node"), F.col("v").alias("other"), "w").unionByName(
        links.select(F.col("v").alias("node"), F.col("u").alias("other"), "w"))
    arcs = _cut(ends)
    nodes = _cut(arcs.groupBy("node").agg(F.sum("w").alias("degree")))
    members = nodes.select(F.col("node").alias("person_id"), "node")
    moved, turn = twice > 0, 0
    while moved:
        places, moved, turn = _settled(arcs, nodes, twice, turn)
        if not moved:
            break
        to = places.select("node", "place")
        members = _cut(members.join(to, "node").select("person_id", F.col("place").alias("node")))
        arcs = _cut(arcs.join(to, "node").select("other", F.col("place").alias("a"), "w")
                    .join(to.select(F.col("node").alias("other"), F.col("place").alias("b")), "other")
                    .where("a != b").groupBy(F.col("a").alias("node"), F.col("b").alias("other")).agg(F.sum("w").alias("w")))
        nodes = _cut(places.groupBy(F.col("place").alias("node")).agg(F.sum("degree").alias("degree")))
    inside = (links.join(members.select(F.col("person_id").alias("u"), F.col("node").alias("a")), "u")
              .join(members.select(F.col("person_id").alias("v"), F.col("node").alias("b")), "v").where("a = b").select("u", "v"))
    parts = connected_components(inside).withColumnRenamed("node", "person_id")
    return members.select("person_id").join(parts, "person_id", "left").select(
        "person_id", F.coalesce("component", "person_id").alias("community_id"))


def modularity(edges: DataFrame, groups: DataFrame) -> float:
    """How much more weight lies inside the communities than chance would put there."""
    links = undirected(edges).join(groups.select(F.col("person_id").alias("u"), F.col("community_id").alias("a")), "u").join(
        groups.select(F.col("person_id").alias("v"), F.col("community_id").alias("b")), "v")
    total = links.agg(F.sum("w")).first()[0]
    if not total:
        return 0.0
    degrees = links.select(F.col("a").alias("c"), "w").unionByName(links.select(F.col("b").alias("c"), "w")).groupBy("c").agg(F.sum("w").alias("d"))
    inside = links.where("a = b").agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0]
    return inside / total - degrees.agg(F.sum((F.col("d") / (2.0 * total)) ** 2)).first()[0]
