"""Stretches of words that repeat with a short period, such as a menu or phrase printed over and over.

A run is a stretch of words with smallest period q (words q apart are equal)
that holds at least ``repeats`` periods and ``least`` words, and that neither
neighbour continues.  Runs are found through a dictionary of basic factors:

1. Stretches of 1, 2, 4, 8, ... words get names, equal ones the same name; the
   name of a longer stretch is that of its two halves.  A stretch that does not
   recur in its text has no name at the next length.
2. For a run with period q, take the least such length of q / 2 or more: some
   stretch of that length inside the run recurs q words on and again q words
   on.  So next occurrences within twice the length that form an arithmetic
   progression propose all periods.
3. Each proposed period of a text is extended as far as it holds.  Stretches
   that a multiple of their period proposed as well are kept once.

NULL and empty texts have no words and no runs.  Rows keep their number;
repeated rows have equal results.  A text of any length is one row's work.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailframe.llm.shared import pieces_of

RUN = "struct<start: long, length: long, period: long>"


def proposed_periods(names: np.ndarray, bounds: np.ndarray, repeats: int) -> list[tuple[int, int]]:
    """(text, period) pairs that contain every run's; text i holds the names from bounds[i] to bounds[i + 1]."""
    n, lengths = len(names), np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    end, most = bounds[1:][text], (lengths // repeats)[text]
    at, key, size, found = np.arange(n), names.astype(np.int64), 1, set()
    name = np.zeros(n, np.int64)
    while len(at):
        order = np.argsort(key, kind="stable") if size > 1 else np.sort(key * n + at) % n
        place, sorted_key = at[order], key[order]
        new = sorted_key[1:] != sorted_key[:-1]
        name[place] = np.concatenate([[0], np.cumsum(new)])
        here, there = place[:-1], place[1:]
        recurs = ~new & (text[here] == text[there]) & (there - here <= most[here])
        here, there = here[recurs], there[recurs]
        step = np.zeros(n, np.int64)
        step[here] = there - here
        regular = (step[here] <= 2 * size) & (step[there] == step[here])
        found.update(zip(text[here[regular]].tolist(), step[here[regular]].tolist()))
        again = np.zeros(n + 1, bool)
        again[here] = again[there] = True
        at = np.flatnonzero(again)
        at = at[(at + 2 * size <= end[at]) & (most[at] > 2 * size)]
        at = at[again[at + size]]
        key = name[at] * n + name[at + size]
        size *= 2
    return sorted(found)


def runs_of(names: np.ndarray, bounds: np.ndarray, least: int, repeats: int) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, by start and period."""
    runs: list[dict] = [{} for _ in range(len(bounds) - 1)]
    for text, period in proposed_periods(names, bounds, repeats):
        words = names[bounds[text]:bounds[text + 1]]
        holds = np.concatenate([[False], words[period:] == words[:-period], [False]])
        starts, ends = np.flatnonzero(~holds[:-1] & holds[1:]), np.flatnonzero(holds[:-1] & ~holds[1:])
        long_enough = ends - starts + period >= max(least, repeats * period)
        for start, stop in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            runs[text].setdefault((start, stop + period), period)  # periods come in ascending order
    return [sorted((start, stop - start, period) for (start, stop), period in found.items()) for found in runs]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words less those that a run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return list(compress(words, np.cumsum(change[:-1]) == 0))


def collapse(docs: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """(doc_id, runs, collapsed): every text's runs, and its words with each run cut to one period."""
    if repeats < 4:
        raise ValueError("periods are only proposed for runs of four periods or more")
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text"):
            texts = [(x or b"").split() for x in batch.column("text").cast(pa.binary()).to_pylist()]
            number = defaultdict(count().__next__)
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)
            names = np.fromiter((number[w] for words in texts for w in words), np.int64, bounds[-1])
            runs = runs_of(names, bounds, least, repeats)
            flat = np.array([r for found in runs for r in found], np.int64).reshape(-1, 3)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum([len(x) for x in runs])]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(flat[:, i].copy()) for i in range(3)], ["start", "length", "period"]))
            left = [b" ".join(without_repeats(w, r) if r else w) for w, r in zip(texts, runs)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(left, pa.binary()).cast(pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return rows.mapInArrow(run, f"doc_id long, runs array<{RUN}>, collapsed string")
