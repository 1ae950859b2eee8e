"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  Among all rates that meet the
targets, the ones with the greatest entropy tilt documents exponentially by
their size: rate = 2 / (1 + exp(-tilt * size / mean size)), between no copy and
two.  Newton's method finds each source's tilt on the table of (source, size,
documents), which has few rows however many documents there are.  Rates are
then rounded into whole copies, largest documents first, and what a source
still lacks or has too much is put right with ever smaller documents.

NULL texts have no words; a source without words takes none.  NULL sources are
one source of their own, last in order.  All sums are exact or run in a fixed
order, so reruns agree.  Repeated rows get their copies like any others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.llm.shared import cut, slots, words

MOST_COPIES = 2
CLOSE = 1e-6  # part of a source's words by which its rates may miss the target
REPAIRS = 10  # each leaves less than half of what was amiss


def sized(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, mark): words of each text, and a hash that tells documents with equal ids apart."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["source"].cast("string").alias("source"),
                       F.size(words(docs["text"])).cast("long").alias("size"), F.xxhash64(docs["text"]).alias("mark"))


def targets(sources: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """(source, source_size, target): ``share`` of all words, dealt by weights that repeat in order of source.

    No target exceeds MOST_COPIES times its source; what is over goes to the
    others by weight, until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sources.select("source", "source_size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"))
    # The sources that stop at their limit are those with the least limit for their weight.  With the sources in
    # that order, each is weighed against what those before it leave for it and those after it.
    limit = F.col("source_size") * float(MOST_COPIES)
    by_need = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = (weighed.withColumn("level", level).withColumn("place", F.row_number().over(by_need))
              .withColumn("full", limit <= F.col("level") * F.col("weight")))
    rest = F.coalesce(F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(everything)["level"], F.lit(0.0))
    return levels.select("source", "source_size", F.when(F.col("full"), limit).otherwise(rest * F.col("weight")).alias("target"))


def _rate(tilt: Column, x: Column) -> Column:
    return F.lit(float(MOST_COPIES)) / (1 + F.exp(-F.greatest(F.least(tilt * x, F.lit(700.0)), F.lit(-700.0))))


def rates(groups: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``rate`` to (source, size, docs): Newton's method on each source's tilt, held inside a bracket."""
    means = groups.groupBy("source").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean"))
    known = wanted.withColumnRenamed("source", "s").join(means, F.col("s").eqNullSafe(F.col("source"))).drop("s")
    full = F.col("target") >= F.col("source_size") * MOST_COPIES
    state = cut(known.select("source", "source_size", "target", "mean", F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"),
                             F.lit(1e6).alias("high"), (full | (F.col("target") <= 0)).alias("done")))
    exact = "decimal(38,6)"
    while state.where(~F.col("done")).limit(1).count():
        x = F.col("size") / F.col("mean")
        rate = _rate(F.col("tilt"), x)
        words_now = F.col("size") * F.col("docs") * rate
        rows = groups.withColumnRenamed("source", "s").join(state.where(~F.col("done")), F.col("s").eqNullSafe(F.col("source")))
        sums = rows.groupBy(F.col("s")).agg(
            F.sum(words_now.cast(exact)).cast("double").alias("got"),
            F.sum((words_now * x * (1 - rate / MOST_COPIES)).cast(exact)).cast("double").alias("slope"))
        over = F.col("got") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - (F.col("got") - F.col("target")) / F.greatest("slope", F.lit(1e-9))
        close = F.abs(F.col("got") - F.col("target")) <= F.col("source_size") * CLOSE
        stuck = high - low < 1e-12
        state = cut(state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "mean",
            F.when(F.col("done") | close, F.col("tilt")).when((newton > low) & (newton < high), newton)
            .otherwise((low + high) / 2).alias("tilt"),
            F.when(F.col("done"), F.col("low")).otherwise(low).alias("low"),
            F.when(F.col("done"), F.col("high")).otherwise(high).alias("high"), (F.col("done") | close | stuck).alias("done")))
    rate = (F.when(F.col("target") <= 0, 0.0).when(full, float(MOST_COPIES))
            .otherwise(_rate(F.col("tilt"), F.col("size") / F.col("mean"))))
    return (groups.withColumnRenamed("source", "s").join(state, F.col("s").eqNullSafe(F.col("source")))
            .select("source", "source_size", "target", "size", "docs", rate.alias("rate")))


def rounded(rated: DataFrame) -> DataFrame:
    """Add ``copies``, the whole copies that all documents of a (source, size) share.

    Running totals of the rates, largest size first, are rounded down; each
    source is then off by no more than its largest documents.  A repair gives
    or takes a copy wherever one fits into what is still amiss.
    """
    down = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    above = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source")
    total = F.sum(F.col("docs") * F.col("rate")).over(down)
    out = rated.withColumn("upto", F.floor(total + 0.5))
    out = out.withColumn("copies", F.col("upto") - F.coalesce(F.lag("upto").over(Window.partitionBy("source").orderBy(F.desc("size"))), F.lit(0)))
    out = out.withColumn("copies", F.greatest(F.least("copies", F.col("docs") * MOST_COPIES), F.lit(0)))
    for _ in range(REPAIRS):
        out = out.withColumn("amiss", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("amiss"))
        room = F.when(fits, F.when(F.col("amiss") > 0, F.col("docs") * MOST_COPIES - F.col("copies")).otherwise(F.col("copies"))).otherwise(0)
        out = out.withColumn("room", room)
        left = F.abs("amiss") - F.coalesce(F.sum(F.col("room") * F.col("size")).over(above), F.lit(0))
        out = out.withColumn("left", left)
        step = F.least(F.col("room"), F.greatest(F.floor(F.col("left") / F.greatest("size", F.lit(1))), F.lit(0)))
        out = out.withColumn("copies", F.col("copies") + F.when(F.col("amiss") > 0, step).otherwise(-step))
    return out.select("source", "source_size", "target", "size", "docs", "copies")


def mix(docs: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """(doc_id, source, size, mark, source_size, target, copies) of every document."""
    rows = cut(sized(docs))
    groups = cut(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")))
    sources = groups.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    shared = cut(rounded(rates(groups, cut(targets(sources, weights, share)))))
    numbered = slots(rows, ["source", "size"], ["doc_id", "mark"], "slot")
    s = shared.select(F.col("source").alias("s"), F.col("size").alias("z"), "source_size", "target", "docs", F.col("copies").alias("all_copies"))
    each = F.floor(F.col("all_copies") / F.col("docs"))
    copies = each + F.when(F.col("slot") < F.col("all_copies") - each * F.col("docs"), 1).otherwise(0)
    return (numbered.join(s, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
            .select("doc_id", "source", "size", "mark", "source_size", "target", copies.cast("int").alias("copies")))


def repeat(docs: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """The mixed corpus: each document as often as it has copies, with all its columns.

    Rows that agree in id, source and text all get the copies of the one with most.
    """
    taken = mix(docs, weights, share).where("copies > 0").groupBy("doc_id", "source", "mark").agg(F.max("copies").alias("most"))
    d = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["doc_id"].cast("long").alias("i"),
                    docs["source"].cast("string").alias("s"), F.xxhash64(docs["text"]).alias("m"))
    met = d.join(taken, F.col("i").eqNullSafe(F.col("doc_id")) & F.col("s").eqNullSafe(F.col("source")) & (F.col("m") == F.col("mark")))
    return met.select("doc", F.explode(F.sequence(F.lit(1), F.col("most")))).select("doc.*")
