"""Graph jobs over stored mail: reply threads, reply depth and person PageRank.

All three are iterative.  Each round is a handful of joins and aggregates;
the driver only reads one number per round (a convergence test), never
data.  Lineage is cut every round with a reliable ``checkpoint()`` into
the folder named by ``spark.checkpoint.dir``, so a lost executor costs one
round, not the whole job.

* Threads are connected components computed with the alternating
  large-star / small-star rounds of Kiveris et al. (SoCC 2014), which
  converge in O(log^2 n) rounds regardless of chain length.
* Depth uses pointer doubling: every round each message jumps to its
  ancestor's ancestor, so a chain of length L resolves in log2(L) rounds;
  a round in which no chain resolves proves the rest are cycles.
* PageRank is the power iteration with dangling mass spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.functions import names as N
from mailframe.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- threads

def reply_links(emails: DataFrame) -> DataFrame:
    """Undirected links (a, b), a < b, between messages joined by reply headers."""
    ids = emails.select(N.utrim(F.col("message_id")).alias("token"), F.col("email_id").alias("b"))
    irt = emails.select(F.col("email_id").alias("a"), N.utrim(F.col("in_reply_to")).alias("token"))
    refs = emails.select(F.col("email_id").alias("a"),
                         F.explode(F.regexp_extract_all(F.coalesce(F.col("msg_references"), F.lit("")),
                                                        F.lit(r"\S+"), 0)).alias("token"))
    tokens = irt.filter(F.col("token").isNotNull() & (F.col("token") != "")).unionByName(refs).distinct()
    links = tokens.join(ids, "token").select("a", "b").filter(F.col("a") != F.col("b"))
    return links.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("mv", "u").alias("m"))
    out = both.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.filter(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"),
                                                       F.least("u", "v").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are stored as (u, v) with u > v; each u links to its smaller neighbours
    m = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = edges.join(m, "u")
    moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).filter(F.col("u") != F.col("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(centre).select(F.greatest("u", "v").alias("u"),
                                             F.least("u", "v").alias("v")).distinct()


def _mark(edges: DataFrame) -> tuple[int, int]:
    """A count and a sum of hashes that tell whether a round changed any edge."""
    row = edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.pmod(F.xxhash64("u", "v"), F.lit(1 << 31))), F.lit(0))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id in its component.

    Rounds go on until one changes nothing; every component is then a star
    around its smallest node.
    """
    e = _cut(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .filter(F.col("u") != F.col("v")).distinct())
    before, now = None, _mark(e)
    while now != before and now[0]:
        e = _cut(_small_star(_large_star(e)))
        before, now = now, _mark(e)
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()


def reply_threads(emails: DataFrame) -> DataFrame:
    comps = connected_components(reply_links(emails))
    rows = emails.select("email_id").join(comps.withColumnRenamed("node", "email_id"), "email_id", "left") \
        .select("email_id", F.coalesce(F.col("component"), F.col("email_id")).alias("thread_id"))
    sizes = rows.groupBy("thread_id").agg(F.count(F.lit(1)).alias("thread_size"))
    return rows.join(sizes, "thread_id").select("email_id", "thread_id", "thread_size")


# ---------------------------------------------------------------- depth

def reply_parents(emails: DataFrame) -> DataFrame:
    """(email_id, parent): the smallest email_id whose trimmed message_id is the trimmed in_reply_to.

    Messages that answer nothing (most of them) stay out of the join.
    """
    first = (emails.select(N.utrim(F.col("message_id")).alias("token"), "email_id").filter(F.col("token") != "")
             .groupBy("token").agg(F.min("email_id").alias("parent")))
    asks = emails.select("email_id", N.utrim(F.col("in_reply_to")).alias("token"))
    replies = asks.filter(F.col("token") != "").join(first, "token", "left")
    parent = F.when(F.col("parent") != F.col("email_id"), F.col("parent"))
    return replies.select("email_id", parent.alias("parent")).unionByName(
        asks.filter(F.coalesce(F.col("token"), F.lit("")) == "").select("email_id", F.lit(None).cast("long").alias("parent")))


def thread_depth(emails: DataFrame) -> DataFrame:
    """(email_id, depth, root_email_id); messages in a cycle of replies have neither.

    Only messages without a known root take part in a round.  Jumps double in
    length, so once a round settles no message, the rest hang on cycles.
    """
    rows = _cut(reply_parents(emails).select(F.col("email_id").alias("node"), F.col("parent").alias("anc")))
    settled = rows.filter(F.col("anc").isNull()).select("node", F.col("node").alias("root"), F.lit(0).alias("depth"))
    open_ = rows.filter(F.col("anc").isNotNull()).select("node", "anc", F.lit(1).alias("dist"))
    pending, before = open_.count(), None
    while pending and pending != before:
        roots = settled.select(F.col("node").alias("anc"), "root", "depth")
        jumps = open_.select(F.col("node").alias("anc"), F.col("anc").alias("next"), F.col("dist").alias("more"))
        step = _cut(open_.join(roots, "anc", "left").join(jumps, "anc", "left"))
        settled = _cut(settled.unionByName(step.filter(F.col("root").isNotNull())
                                           .select("node", "root", (F.col("dist") + F.col("depth")).alias("depth"))))
        open_ = step.filter(F.col("root").isNull()).select("node", F.col("next").alias("anc"), (F.col("dist") + F.col("more")).alias("dist"))
        before, pending = pending, open_.count()
    return settled.select(F.col("node").alias("email_id"), F.col("depth").cast("int").alias("depth"), F.col("root").alias("root_email_id")).unionByName(
        open_.select(F.col("node").alias("email_id"), F.lit(None).cast("int").alias("depth"), F.lit(None).cast("long").alias("root_email_id")))


# ---------------------------------------------------------------- pagerank

def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             most_rounds: int = 1000, check_every: int = 5) -> DataFrame:
    """PageRank over weighted edges (src, dst, weight); ranks sum to 1.

    Ranks stay normalised, so the mass of nodes without out-edges is
    ``1 - sum(contributions)``: a scalar subquery over the same
    contributions, whose exchange Spark reuses.  Each iteration's ranks are
    checkpointed (one job), so the plan never grows; convergence is tested
    every few iterations.  Ranks that don't settle in ``most_rounds`` raise an error.
    """
    e = edges.select("src", "dst", F.col("weight").cast("double").alias("w"))
    outw = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = _cut(e.join(outw, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    nodes = _cut(e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("person_id"), F.lit(0.0).alias("rank"))
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank"), F.lit(0.0).alias("old"))
    for i in range(1, most_rounds + 1):
        contrib = (norm.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        spread = contrib.select(F.coalesce(F.sum("c"), F.lit(0.0))).scalar()
        base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * (F.lit(1.0) - spread)
        ranks = _cut(ranks.select("id", F.col("rank").alias("old")).join(contrib, "id", "left")
                     .select("id", (base + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
                             "old"))
        if i % check_every == 0:
            delta = ranks.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {most_rounds} rounds")
    return ranks.select(F.col("id").alias("person_id"), "rank")
