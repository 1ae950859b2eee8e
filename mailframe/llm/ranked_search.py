"""The best documents for every item of a query set, by the words they share.

Documents and items are cut into terms: runs of ASCII letters and digits and
of all other characters beyond ASCII, A-Z in lower case.  Rare terms weigh
more, and repetitions count less the longer a document is (see ``weight`` and
``length_norm``; all but the logarithm is integer arithmetic).

1. One pass over the texts keeps, for each document, its length and how often
   it holds each term of the items.
2. A second pass over those lists goes block by block.  For each item it sets
   one bit per term in the mask of every document that holds the term, groups
   documents by mask, and bounds each mask's score by the best that its terms
   reach in the block.  Masks are evaluated by descending bound until none
   left can enter the item's best documents.
3. The best documents of all tasks meet by item.

Terms are compared by 64-bit hashes.  The terms of the items are sent to all
tasks; a large query set is cut into blocks of ``TERMS_AT_ONCE``.  Rows that
share an item_id are one item with the terms of all of them.  NULL texts have
no terms.  Repeated documents are ranked one by one; documents without an id
rank before others of equal score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailframe.llm.hashing import Stretches, text_bytes
from mailframe.llm.shared import pieces_of, saved

TERMS_AT_ONCE = 2_000_000  # pairs of item and term, 8 bytes each in a task
NO_ID = -(1 << 63)

_in_term = np.zeros(256, bool)
_in_term[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


def weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_norm(terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    return 10 + (90 * terms * documents) // max(all_terms, 1)


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every term of all texts, and which text it is from."""
    data, offsets = text_bytes(column)
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    inside = np.concatenate([[False], _in_term[data], [False]])
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return Stretches(data, fold_case=True).hashes(starts, ends), np.searchsorted(offsets, starts, "right") - 1


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term): the distinct terms of each item, as hashes."""
    rows = items.select(items["item_id"].alias("item_id"), items["text"].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text"):
            hashes, text = term_hashes(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(text)), pa.array(hashes.view(np.int64))],
                                             ["item_id", "term"])

    return rows.mapInArrow(run, f"item_id {rows.schema['item_id'].dataType.simpleString()}, term long").distinct()


def held_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, times): each document's length, and how often it holds which of the sorted ``terms``."""
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.zeros(1 << 22, bool)  # tells most other terms without a search
        likely[terms & np.uint64(len(likely) - 1)] = True
        for batch in pieces_of(batches, "text"):
            hashes, text = term_hashes(batch.column("text"))
            maybe = likely[hashes & np.uint64(len(likely) - 1)]
            place = np.minimum(np.searchsorted(terms, hashes[maybe]), max(len(terms) - 1, 0))
            known = terms[place] == hashes[maybe]
            held, times = np.unique(text[maybe][known] * len(terms) + place[known], return_counts=True)
            ends = np.searchsorted(held, np.arange(len(batch) + 1) * len(terms)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(text, minlength=len(batch)), pa.int64()),
                 *(pa.ListArray.from_arrays(pa.array(ends), pa.array(x, pa.int32())) for x in (held % len(terms), times))],
                ["doc_id", "n", "terms", "times"])

    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


class Block:
    """Documents of one block with the scores that each term adds to them."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, all_terms: int):
        self.ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
        norm = length_norm(batch.column("n").to_numpy(), documents, all_terms)
        sizes = pc.list_value_length(batch.column("terms")).to_numpy()
        self.ends = np.cumsum(sizes, dtype=np.int64)
        self.starts = self.ends - sizes
        doc = np.repeat(np.arange(len(sizes)), sizes)
        self.terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        self.adds = weights[self.terms] * ((1_000_000_000 * times) // (1000 * times + 8 * norm[doc]))
        order = np.argsort(self.terms, kind="stable")
        self.docs_by_term = doc[order]
        self.first = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, self.terms, self.adds)

    def masks(self, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with a term of the item, the group of equal masks that each belongs to, and each group's bound."""
        words = np.zeros((-(-len(item) // 64), len(self.ids)), np.uint64)
        for bit, term in enumerate(item):
            words[bit // 64, self.docs_by_term[self.first[term]:self.first[term + 1]]] |= np.uint64(1 << bit % 64)
        docs = np.flatnonzero(words.any(axis=0)) if len(item) else np.zeros(0, np.int64)
        group, bound = np.zeros(len(docs), np.int64), np.zeros(1, np.int64)
        if not len(docs):
            return docs, group, bound
        for i, word in enumerate(words):
            terms = self.most[item[64 * i:64 * i + 64]]
            distinct, part = np.unique(word[docs], return_inverse=True)
            adds = ((distinct[:, None] >> np.arange(len(terms), dtype=np.uint64)) & np.uint64(1)).astype(np.int64) @ terms
            both, group = np.unique(group * len(distinct) + part, return_inverse=True)
            bound = bound[both // len(distinct)] + adds[both % len(distinct)]
        return docs, group, bound

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``wanted`` tells the item's terms."""
        sizes = self.ends[docs] - self.starts[docs]
        upto = np.cumsum(sizes)
        at = np.repeat(self.starts[docs] - (upto - sizes), sizes) + np.arange(upto[-1])
        sums = np.concatenate([[0], np.cumsum(np.where(wanted[self.terms[at]], self.adds[at], 0))])
        return sums[upto] - sums[upto - sizes]


def better(best: tuple[np.ndarray, np.ndarray], ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of two lists: highest score first, then lowest id."""
    ids, scores = np.concatenate([best[0], ids]), np.concatenate([best[1], scores])
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_block(block: Block, item: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    docs, group, bound = block.masks(item)
    if not len(docs):
        return best
    wanted = np.zeros(len(block.most), bool)
    wanted[item] = True
    order = np.argsort(-bound, kind="stable")  # masks by descending bound
    held = np.cumsum(np.bincount(group, minlength=len(bound))[order])
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    done, size = 0, k
    while done < len(order):
        floor = best[1][-1] if len(best[1]) == k else 1
        upto = min(np.searchsorted(held, (held[done - 1] if done else 0) + size) + 1,
                   np.searchsorted(-bound[order], -floor, "right"))
        if upto <= done:
            break  # no mask left reaches the k-th best score
        some = docs[(rank[group] >= done) & (rank[group] < upto)]
        scores = block.scores(some, wanted)
        best = better(best, block.ids[some][scores >= floor], scores[scores >= floor], k)
        done, size = upto, 4 * size
    return best


def rank(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every item with a score above 0."""
    terms_of = saved(item_terms(items), "ranked_search/items")
    blocks = -(-terms_of.count() // TERMS_AT_ONCE)
    parts = [_rank_block(docs, terms_of.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i), k) for i in range(max(blocks, 1))]
    best = reduce(DataFrame.unionByName, parts)
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return (best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _rank_block(docs: DataFrame, terms_of: DataFrame, k: int) -> DataFrame:
    found = terms_of.groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect()
    terms = np.unique(np.array([t for r in found for t in r.terms], np.int64).view(np.uint64))
    held = saved(held_terms(docs, terms), "ranked_search/terms")
    totals = held.agg(F.count(F.when(F.col("n") > 0, 1)).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = held.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(terms), np.int64)
    for r in holding:
        weights[r.term] = weight(totals.documents, r["count"])
    of_items = [np.searchsorted(terms, np.array(r.terms, np.int64).view(np.uint64)) for r in found]
    documents, all_terms, ids = totals.documents, totals.terms, [r.item_id for r in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(of_items)
        for batch in batches:
            block = Block(batch, weights, documents, all_terms)
            best = [search_block(block, item, kept, k) for item, kept in zip(of_items, best)]
        for first in range(0, len(best), 10_000):
            some = best[first:first + 10_000]
            item = np.repeat(np.arange(first, first + len(some)), [len(x[0]) for x in some])
            doc = np.concatenate([x[0] for x in some])
            yield pa.RecordBatch.from_arrays(
                [pa.array(item), pa.array(doc, mask=doc == NO_ID), pa.array(np.concatenate([x[1] for x in some]))],
                ["item", "doc_id", "score"])

    spark, id_type = docs.sparkSession, terms_of.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {id_type}")
    return held.mapInArrow(run, "item long, doc_id long, score long").join(F.broadcast(names), "item").drop("item")
