"""Near-duplicate documents: MinHash signatures that nearly agree in a chunk meet in a join, then exact checks.

A document is the set of its distinct five-word shingles.  Its signature holds
the low 16 bits of 24 least hashes, in six chunks of four.  Two signatures that
differ in at most 11 places have, by the pigeonhole principle, a chunk that
differs in at most one; each chunk is therefore entered four times, each time
without one of its values, and equal entries meet in a join.  No pair within
that distance is missed, and every pair that meets is checked, however far apart
its signatures are.  Of documents with 85 % of their shingles in common, about
two pairs in a million never meet; with 80 %, about 35 in a million.

Entries that many documents share are not expanded into all pairs.  The
document with the smallest id is compared with all others first.  Documents that are
linked by then need no further comparison with one another.  Those still apart
are dealt to blocks, each with an index of its shingles, and all that share an
entry with a block's documents stream past it; no pair is written down unless it
links two groups.  Every link counts only if the full sets confirm it.

Texts without words are linked with nothing.  Equal sets are one node.  Rows
that share an id are one document; rows without an id are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.llm.hashing import Stretches, mixed, text_bytes
from mailframe.llm.shared import cut, pieces_of
from mailframe.operators.graph import connected_components

SHINGLE = 5
CHUNKS, CHUNK = 6, 4
SMALL = 100_000  # rows of at most 60 bytes that may be broadcast
BLOCK = 1_000_000  # shingles in the index of a block, about 40 bytes each

_factors = np.random.default_rng(85).integers(0, 1 << 63, CHUNKS * CHUNK + SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(texts)
    white = (data == 32) | ((data >= 9) & (data <= 13))
    begins, ends = ~white, ~white
    if len(data):
        borders = offsets[(offsets > 0) & (offsets < len(data))]
        after_white = np.concatenate([[True], white[:-1]])
        after_white[borders] = True
        begins = ~white & after_white
        before_white = np.concatenate([white[1:], [True]])
        before_white[borders - 1] = True
        ends = ~white & before_white
    starts = np.flatnonzero(begins)
    hashes = Stretches(data, fold_case=True).hashes(starts, np.flatnonzero(ends) + 1)
    bounds = np.searchsorted(starts, offsets)
    joined = np.zeros(max(0, len(hashes) - SHINGLE + 1), np.uint64)
    for i in range(SHINGLE):
        joined += hashes[i:len(hashes) - SHINGLE + 1 + i] * _factors[i] if len(joined) else joined
    joined = mixed(joined)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= SHINGLE:
            sets.append(np.unique(joined[a:b - SHINGLE + 1]))
        else:
            sets.append(mixed(np.sum(hashes[a:b] * _factors[:b - a], keepdims=True) + np.uint64(b - a)) if b > a else joined[:0])
    return sets


def digest(found: np.ndarray) -> tuple[int, int]:
    """Two numbers that tell sets apart."""
    return (int(np.sum(found, dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mixed(found ^ _factors[0]), initial=np.uint64(0)).view(np.int64)))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 16-bit values for each set, none of which may be empty."""
    values = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(x) for x in sets])[:-1]])
    least = np.stack([np.minimum.reduceat((values ^ (values >> np.uint64(29))) * f, starts) for f in _factors[:CHUNKS * CHUNK]], axis=1)
    return (mixed(least) & np.uint64(0xFFFF)).astype(np.uint16)


def entries(signs: np.ndarray) -> np.ndarray:
    """For each signature the hashes of its chunks without one value each."""
    out = []
    for chunk in range(CHUNKS):
        part = signs[:, chunk * CHUNK:(chunk + 1) * CHUNK].astype(np.uint64)
        for left_out in range(CHUNK):
            key = np.full(len(signs), chunk * CHUNK + left_out + 1, np.uint64)
            for i in range(CHUNK):
                if i != left_out:
                    key = (key << np.uint64(16)) | part[:, i]
            out.append(mixed(key))
    return np.stack(out, axis=1)


def described(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, a, b, entries) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            full = [i for i, x in enumerate(sets) if len(x)]
            keys = [None] * len(sets)
            if full:
                for i, k in zip(full, entries(signatures([sets[i] for i in full])).view(np.int64)):
                    keys[i] = k
            marks = [digest(x) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array([x[0] for x in marks], pa.int64()),
                 pa.array([x[1] for x in marks], pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "a", "b", "entries"])

    return (docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, n_shingles long, a long, b long, entries array<long>"))


def confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """(u, v) of the ``pairs`` (u, v, a, b: sets of v; ua, ub: sets of u) whose full sets have enough in common.

    The texts of v travel to that of u.  A u with many partners is dealt to
    several places, and partners stream past it, so no group is held at once.
    """
    load = pairs.groupBy("u", "ua", "ub").agg(F.ceil(F.count(F.lit(1)) / 2000).alias("parts"))
    dealt = pairs.join(load, ["u", "ua", "ub"]).withColumn("part", F.pmod(F.hash("v"), F.col("parts")))
    asked = (dealt.select("u", "part", F.col("v").alias("id"), "a", "b", "ua", "ub", F.lit(1).alias("role"))
             .unionByName(load.select("u", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("u").alias("id"),
                                      F.col("ua").alias("a"), F.col("ub").alias("b"), "ua", "ub", F.lit(0).alias("role"))))
    asked = cut(asked)
    if asked.count() <= SMALL:
        asked = F.broadcast(asked)
    texts = docs.select(docs["doc_id"].cast("long").alias("id"), docs["text"].cast("string").alias("text"))
    together = (texts.join(asked, "id").repartition("u", "ua", "ub", "part")
                .sortWithinPartitions("u", "ua", "ub", "part", "role"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, None
        for batch in pieces_of(batches, "text"):
            found = []
            columns = [batch.column(c).to_pylist() for c in ("u", "ua", "ub", "part", "role", "id", "a", "b")]
            for (u, ua, ub, part, role, i, a, b), other in zip(zip(*columns), shingle_sets(batch.column("text"))):
                if digest(other) != (a, b):
                    continue  # another text under the same id
                if role == 0:
                    centre, own = (u, ua, ub, part), other
                elif centre == (u, ua, ub, part):
                    at = np.searchsorted(own, other)
                    shared = int(np.count_nonzero(own[np.minimum(at, len(own) - 1)] == other))
                    if 100 * shared >= percent * (len(own) + len(other) - shared):
                        found.append((u, i))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["u", "v"])

    return together.mapInArrow(run, "u long, v long").distinct()


def _near(percent: int) -> Column:
    """Whether two sets can have enough in common, by their sizes."""
    return 100 * F.least("n", "un") >= percent * F.greatest("n", "un")


class Block:
    """An index of several documents' shingles that finds which of them another document is linked with."""

    def __init__(self, percent: int):
        self.percent, self.sets, self.groups = percent, [], []
        self.shingles: np.ndarray | None = None

    def add(self, found: np.ndarray, group: int) -> None:
        self.sets.append(found)
        self.groups.append(group)

    def linked_groups(self, other: np.ndarray) -> list[int]:
        """The groups of the documents that have enough in common with ``other``."""
        if not self.sets:
            return []
        if self.shingles is None:
            self.sizes, self.of = np.array([len(x) for x in self.sets]), np.array(self.groups)
            joined = np.concatenate(self.sets)
            order = np.argsort(joined)
            self.shingles, self.owners = joined[order], np.repeat(np.arange(len(self.sets)), self.sizes)[order]
            self.sets = [None]
        low, high = np.searchsorted(self.shingles, other, "left"), np.searchsorted(self.shingles, other, "right")
        many = high - low
        hits = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
        shared = np.bincount(self.owners[hits], minlength=len(self.sizes))
        return np.unique(self.of[100 * shared >= self.percent * (self.sizes + len(other) - shared)]).tolist()


def links_between_groups(docs: DataFrame, met: DataFrame, outside: DataFrame, percent: int) -> DataFrame:
    """(u, v): a document v, and another group u that it is linked with.

    ``met`` (entry, v, a, b, own) holds the documents of each entry with their groups, ``outside``
    (entry, v, a, b, own, n) those to compare with all others there.  Each of the latter has its
    place in a block of the entry where most of them meet, so that a family shares few blocks.
    """
    many = outside.groupBy("entry").agg(F.count(F.lit(1)).alias("many"))
    homes = (outside.join(many, "entry").groupBy("v", "a", "b", "own", "n")
             .agg(F.max(F.struct("many", "entry")).alias("top")).withColumn("home", F.col("top.entry")))
    blocks = homes.groupBy("home").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    homes = cut(homes.join(blocks, "home").select("home", F.pmod(F.xxhash64("v", "a"), F.col("blocks")).alias("part"), "v", "a", "b", "own"))
    calls = outside.select("entry", "v", "a", "b").join(homes.drop("own"), ["v", "a", "b"]).select("entry", "home", "part").distinct()
    asked = cut(met.join(calls, "entry").select("home", "part", "v", "a", "b", "own").distinct().withColumn("role", F.lit(1))
                .unionByName(homes.withColumn("role", F.lit(0))).withColumnRenamed("v", "id"))
    if asked.count() <= SMALL:
        asked = F.broadcast(asked)
    texts = docs.select(docs["doc_id"].cast("long").alias("id"), docs["text"].cast("string").alias("text"))
    together = texts.join(asked, "id").repartition("home", "part").sortWithinPartitions("home", "part", "role")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, block = None, Block(percent)
        for batch in pieces_of(batches, "text"):
            found = []
            columns = [batch.column(c).to_pylist() for c in ("home", "part", "role", "id", "a", "b", "own")]
            for (home, part, role, i, a, b, own), other in zip(zip(*columns), shingle_sets(batch.column("text"))):
                if place != (home, part):
                    place, block = (home, part), Block(percent)
                if digest(other) != (a, b):
                    continue  # another text under the same id
                if role == 0:
                    block.add(other, own)
                else:
                    found += [(group, i) for group in block.linked_groups(other) if group != own]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["u", "v"])

    return together.mapInArrow(run, "u long, v long").distinct()


def components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that links reach from each document."""
    rows = cut(described(docs))
    linked = rows.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    nodes = linked.groupBy("a", "b").agg(F.min("doc_id").alias("id"))
    # One row for each different set, under the smallest id that has it
    sets = cut(linked.join(nodes.select("a", "b", F.col("id").alias("doc_id")), ["a", "b", "doc_id"])
               .dropDuplicates(["a", "b"]).select(F.col("doc_id").alias("v"), "a", "b", F.col("n_shingles").alias("n"), "entries"))
    members = sets.select("v", "a", "b", F.explode("entries").alias("entry"))
    firsts = members.groupBy("entry").agg(F.min(F.struct("v", "a", "b")).alias("first"), F.count(F.lit(1)).alias("many")).where("many > 1")
    met = cut(members.join(firsts, "entry").select("entry", "v", "a", "b", F.col("first.v").alias("u"), F.col("first.a").alias("ua"), F.col("first.b").alias("ub")))
    others = sets.select(F.col("v").alias("u"), F.col("a").alias("ua"), F.col("b").alias("ub"), F.col("n").alias("un"))
    names = ["v", "a", "b", "u", "ua", "ub"]

    def near(pairs: DataFrame) -> DataFrame:
        full = pairs.join(sets.drop("entries"), ["v", "a", "b"]).join(others, ["u", "ua", "ub"])
        return full.where(_near(percent)).select(*names)

    stars = near(met.select(*names).where((F.col("a") != F.col("ua")) | (F.col("b") != F.col("ub"))).distinct())
    links = cut(confirmed(docs, stars, percent))
    # An id with several texts links all documents that have one of them
    placed_ids = linked.join(nodes, ["a", "b"]).select("doc_id", "id")
    several = placed_ids.groupBy("doc_id").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    links = cut(links.unionByName(placed_ids.join(several, "doc_id", "left_semi").select(F.col("doc_id").alias("u"), F.col("id").alias("v"))))

    groups = _groups(links)
    # What is still apart although it met in an entry: those outside the first one's group, with everyone else there.
    # The first one has been compared with all, so an entry counts only if the others are of several groups.
    placed = met.where((F.col("v") != F.col("u")) | (F.col("a") != F.col("ua")) | (F.col("b") != F.col("ub")))
    placed = placed.join(groups.select(F.col("node").alias("v"), "component"), "v", "left").withColumn("own", F.coalesce("component", "v")).drop("component")
    placed = placed.join(groups.select(F.col("node").alias("u"), F.col("component").alias("c")), "u", "left").withColumn("main", F.coalesce("c", "u"))
    placed = cut(placed.select("entry", "v", "a", "b", "own", (F.col("own") != F.col("main")).alias("outside")))
    mixed_entries = placed.groupBy("entry").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high").select("entry")
    placed = cut(placed.join(mixed_entries, "entry"))
    outside = cut(placed.where("outside").drop("outside").join(sets.select("v", "a", "b", "n"), ["v", "a", "b"]))
    more = cut(links_between_groups(docs, placed.drop("outside"), outside, percent))
    if more.limit(1).count():
        groups = _groups(links.unionByName(more))
    own = rows.join(nodes, ["a", "b"], "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    has = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return own.select("doc_id", "n_shingles", F.when(has, F.coalesce("component", "id")).otherwise(F.col("doc_id")).alias("component_id"))


def _groups(links: DataFrame) -> DataFrame:
    return connected_components(links.where("u != v"))


def keep_first(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    gone = components(docs, percent).where("doc_id != component_id").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
