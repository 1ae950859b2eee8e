"""Token counts without token ids, by merging byte pairs in a heap over a linked list.

A word starts as a list of single symbols.  The adjacent pair with the lowest
merge rank is popped from a heap and joined, its new neighbours are pushed,
until no pair has a rank.  The word's tokens are its first symbols less the
merges.  Splitting, normalizing and special strings follow the tokenizer file.

NULL and empty texts have no tokens.  Words of any length take time in
proportion to their length times its logarithm.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.llm.shared import pieces_of
from mailframe.llm.vocabulary import TABLE_LIMIT, ChunkTable, kept_table


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges a word takes, lowest rank first and leftmost among equals."""
    n, rank_of = len(symbols), ranks.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # An entry is rank * n + place, so that the heap compares plain integers
    heap = [rank * n + i for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        lowest, i = divmod(heapq.heappop(heap), n)
        j = after[i]
        if j >= n or rank_of((symbols[i], symbols[j])) != lowest:
            continue  # one of the two has been merged meanwhile
        merges += 1
        symbols[i], symbols[j] = symbols[i] + symbols[j], ""
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (rank := rank_of((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, rank * n + i)
        if (h := before[i]) >= 0 and (rank := rank_of((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, rank * n + h)
    return merges


def counting_table(tokenizer_json: str) -> ChunkTable:
    """Token counts of distinct chunks for a BPE tokenizer file."""
    from tokenizers import Tokenizer

    tokenizer, spec = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
    pairs = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
    ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
    end = spec["model"].get("end_of_word_suffix") or ""
    special = {x["content"] for x in spec["added_tokens"]}
    cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
    normal, split = tokenizer.normalizer, tokenizer.pre_tokenizer

    known: dict[str, int] = {}  # chunks differ by case and punctuation more than their words do

    def of_word(word: str) -> int:
        if word not in known:
            if len(known) >= TABLE_LIMIT:
                known.clear()
            symbols = list(word)
            symbols[-1] += end
            known[word] = len(symbols) - count_merges(symbols, ranks)
        return known[word]

    def of_chunk(chunk: str) -> int:
        total = 0
        for part in cut.split(chunk) if cut else [chunk]:
            if part in special:
                total += 1
            elif part:
                part = normal.normalize_str(part) if normal else part
                total += sum(of_word(word) for word, _ in split.pre_tokenize_str(part))
        return total

    lead = tokenizer.encode(" a", add_special_tokens=False).ids != tokenizer.encode("a", add_special_tokens=False).ids
    return ChunkTable(lambda fresh: [[of_chunk(x)] for x in fresh], lead)


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text."""
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept_table("counts", tokenizer_json, counting_table)
        for batch in pieces_of(batches, "text"):
            counts, chunks = table.look_up(batch.column("text"))
            sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            ends = np.cumsum(chunks)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(batch.column("text")).cast(pa.int64()),
                 pa.array(sums[ends] - sums[ends - chunks])], ["doc_id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
