"""Removal of passages that occurred before, byte for byte, anywhere in the corpus.

A byte goes if it lies in a window of 100 bytes that also starts earlier: in a
document with a smaller id, or further up in the same one.  What is removed is
the same as with a suffix array over all texts in order of id, in which every
window but the first of its kind is marked; here no task needs all texts.

1. Every window is named after the least hash of the 24-byte strings inside
   it.  Neighbouring windows with one name make a segment, and equal windows,
   wherever they are, lie in segments of one name.
2. Segments meet by name.  Where whole segments are equal, all but the first
   are covered.  First ones that differ from others of their name (at the ends
   of copied passages) fetch their bytes and are compared window by window.
3. Each text drops what is covered.

NULL texts are empty; texts under 100 bytes stay whole.  Documents without an
id come before all others.  Rows that repeat both id and text are one document
and share its result; rows that repeat an id alone are told apart by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.llm.hashing import Stretches, text_bytes
from mailframe.llm.shared import pieces_of, saved

WINDOW = 100
NAME_BYTES = 24
MANY = 10_000  # differing segments of one name that are compared in one place; more are dealt out by window

COVERED, SINGLE, REPETITIVE, COMPARE, SCATTER = range(5)
SEGMENTS = "name long, body long, id long, mark long, at int, n int, kind int"


def keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    return docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))


def least_of_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    least, have = hashes, 1
    while have * 2 <= size:
        least, have = np.minimum(least[:-have], least[have:]), have * 2
    return np.minimum(least[:len(least) - (size - have)], least[size - have:]) if size > have else least


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Name, body hash, text, start and number of windows of each segment, and whether a window may recur inside."""
    if len(data) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    inside = WINDOW - NAME_BYTES + 1
    stretches = Stretches(data)
    hashes = stretches.windows(NAME_BYTES)
    names = least_of_windows(hashes, inside)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:len(names)] == text[WINDOW - 1:]
    new = np.flatnonzero((names[1:] != names[:-1]) | (text[1:len(names)] != text[:len(names) - 1]) | (whole[1:] != whole[:-1])) + 1
    starts, ends = np.concatenate([[0], new]), np.concatenate([new, [len(names)]])
    kept = whole[starts]
    starts, ends = starts[kept], ends[kept]
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    around = np.lib.stride_tricks.sliding_window_view(hashes, inside)
    recurs = np.zeros(len(starts), bool)
    for i in range(0, len(starts), 20_000):
        part = slice(i, i + 20_000)
        first = starts[part] + np.argmin(around[starts[part]], axis=1)
        last = ends[part] - 1 + inside - 1 - np.argmin(around[ends[part] - 1][:, ::-1], axis=1)
        recurs[part] = first != last
    return names[starts], stretches.hashes(starts, ends - 1 + WINDOW), text[starts], starts - offsets[text[starts]], ends - starts, recurs


def first_of(*columns: np.ndarray) -> np.ndarray:
    """For rows in order: whether a row differs from the one before in any column."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def batch_of(columns: dict[str, np.ndarray], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[k]).cast(t) for k, t in types.items()], list(types))


SEGMENT_TYPES = {"name": pa.int64(), "body": pa.int64(), "id": pa.int64(), "mark": pa.int64(), "at": pa.int32(), "n": pa.int32(), "kind": pa.int32()}


def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of texts; those that an earlier text of the same batch has are covered at once."""
    for batch in pieces_of(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        names, bodies, text, at, n, recurs = segments(data, offsets)
        if not len(names):
            continue
        ids, marks = (batch.column(c).to_numpy()[text] for c in ("id", "mark"))
        names, bodies = names.view(np.int64), bodies.view(np.int64)
        order = np.lexsort((at, marks, ids, n, bodies, names))
        rows = {"name": names, "body": bodies, "id": ids, "mark": marks, "at": at, "n": n, "kind": np.where(recurs, REPETITIVE, SINGLE)}
        rows = {k: v[order] for k, v in rows.items()}
        yield from settle(rows, compare=False)


def settle(rows: dict[str, np.ndarray], compare: bool, sent: bool = False) -> Iterator[pa.RecordBatch]:
    """Rows in order of name, body and place: mark all but the first of equal ones as covered.

    With ``compare``, first ones go on only where their name has several
    bodies or their windows may recur.
    """
    name, body = rows["name"], rows["body"]
    first = first_of(name, body, rows["n"])
    same_place = ~first_of(rows["id"], rows["mark"], rows["at"], name)  # the same document once more
    kind = np.where(first, rows["kind"], COVERED)
    keep = first | ~same_place
    if compare:
        group = np.cumsum(first_of(name)) - 1
        several = np.bincount(group, weights=first, minlength=1)[group] > 1 if len(group) else first
        keep &= ~first | several | (kind == REPETITIVE)
        kind = np.where(first, COMPARE, kind)
    rows = {k: v[keep] for k, v in (rows | {"kind": kind}).items()}
    if len(rows["name"]):
        # covered rows are only carried on: a name of their own spreads them
        rows["name"] = np.where(rows["kind"] == COVERED, rows["id"] * 0x9E3779B1 + rows["at"], rows["name"]) if not compare else rows["name"]
        yield batch_of(rows, SEGMENT_TYPES)


def meet_by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments in order of name: what is covered, and what must be compared by windows.

    Only the first segments of each body of the last name wait for the next
    batch.  A name with more than MANY of them goes on window by window.
    """
    held: dict[str, np.ndarray] | None = None
    scattered = None  # a name whose segments are passed on as they come
    for batch in batches:
        new = {k: batch.column(k).to_numpy() for k in SEGMENT_TYPES}
        passed = new["kind"] == COVERED
        if passed.any():
            yield batch_of({k: v[passed] for k, v in new.items()}, SEGMENT_TYPES)
            new = {k: v[~passed] for k, v in new.items()}
        if held is not None:
            new = {k: np.concatenate([held[k], v]) for k, v in new.items()}
        if not len(new["name"]):
            continue
        last = new["name"] == new["name"][-1]
        done = {k: v[~last] for k, v in new.items()}
        held = {k: v[last] for k, v in new.items()}
        if scattered is not None and len(done["name"]) and (rest := done["name"] == scattered).any():
            yield from scatter({k: v[rest] for k, v in done.items()})
            done = {k: v[~rest] for k, v in done.items()}
            scattered = None
        yield from settle(done, compare=True)
        first = first_of(held["body"], held["n"])
        again = ~first & first_of(held["id"], held["mark"], held["at"])
        if again.any():
            yield batch_of({k: v[again] for k, v in (held | {"kind": np.zeros(len(first), np.int32)}).items()}, SEGMENT_TYPES)
        held = {k: v[first] for k, v in held.items()}
        if len(held["name"]) > MANY or scattered == held["name"][-1]:
            scattered = held["name"][-1]
            # the last body stays: more of it may follow
            yield from scatter({k: v[:-1] for k, v in held.items()})
            held = {k: v[-1:] for k, v in held.items()}
    if held is not None and len(held["name"]):
        yield from scatter(held) if scattered == held["name"][-1] else settle(held, compare=True)


def scatter(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Pass segments of one name on to be compared window by window."""
    first = first_of(rows["body"], rows["n"])
    keep = first | first_of(rows["id"], rows["mark"], rows["at"])
    if keep.any():
        yield batch_of({k: v[keep] for k, v in (rows | {"kind": np.where(first, SCATTER, COVERED)}).items()}, SEGMENT_TYPES)


def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments that are to be compared, or of each of their windows."""
    for batch in pieces_of(batches, "text"):
        keys, ids, marks, places, parts = [], [], [], [], []
        for i, mark, text, asked in zip(*(batch.column(c).to_pylist() for c in ("id", "mark", "text", "asked"))):
            data = text.encode()
            for x in asked:
                at, n = x["at"], x["n"]
                if x["kind"] == COMPARE:
                    found = [(x["name"], at, data[at:at + n - 1 + WINDOW])]
                else:
                    names = Stretches(np.frombuffer(data[at:at + n - 1 + WINDOW], np.uint8)).windows(WINDOW).view(np.int64)
                    found = [(int(name), at + j, data[at + j:at + j + WINDOW]) for j, name in enumerate(names)]
                for key, place, part in found:
                    keys.append(key), ids.append(i), marks.append(mark), places.append(place), parts.append(part)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(marks, pa.int64()),
                                          pa.array(places, pa.int32()), pa.array(parts, pa.binary())], ["name", "id", "mark", "at", "part"])


def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments in order of name and place: the runs of windows that an earlier segment of their name has."""
    seen, name, before = np.zeros(0, np.uint64), None, None
    for batch in pieces_of(batches, "part"):
        places = [batch.column(c).to_numpy() for c in ("name", "id", "mark", "at")]
        once = first_of(*places)  # a document that is there twice counts once
        once[0] = before != tuple(x[0] for x in places)
        before = tuple(x[-1] for x in places)
        batch = batch.filter(pa.array(once))
        if not len(batch):
            continue
        parts, names = batch.column("part"), batch.column("name").to_numpy()
        sizes = pc.binary_length(parts).to_numpy()
        begin = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        data = np.frombuffer(b"".join(parts.to_pylist()), np.uint8)
        row = np.repeat(np.arange(len(sizes)), sizes - WINDOW + 1)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes - WINDOW + 1) - (sizes - WINDOW + 1), sizes - WINDOW + 1)
        hashes = Stretches(data).windows(WINDOW)[begin[row] + offset]
        _, firsts = np.unique(hashes, return_index=True)
        covered = np.ones(len(hashes), bool)
        covered[firsts] = False
        if name == names[0]:
            covered |= np.isin(hashes, seen)
        tail = names[row] == names[-1]
        seen = np.union1d(seen, hashes[tail]) if name == names[-1] else np.unique(hashes[tail])
        name = names[-1]
        where = np.flatnonzero(covered)
        runs = first_of(row[where], where - np.arange(len(where)))
        starts = where[runs]
        lengths = np.diff(np.concatenate([np.flatnonzero(runs), [len(where)]]))
        at = row[starts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(at)), batch.column("mark").take(pa.array(at)),
             pa.array((batch.column("at").to_numpy()[at] + offset[starts]).astype(np.int32)), pa.array(lengths.astype(np.int32))],
            ["id", "mark", "at", "n"])


def drop(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes of covered windows; ``spans`` lists what went as (start, end).

    As text, what is left of a character that was cut apart goes too.
    """
    for batch in pieces_of(batches, "text"):
        spans, kept = [], []
        for text, covered in zip(batch.column("text").to_pylist(), batch.column("covered").to_pylist()):
            data, gone = text.encode(), []
            for start, end in sorted((x["at"], x["at"] + x["n"] - 1 + WINDOW) for x in covered or ()):
                if gone and start <= gone[-1][1]:
                    gone[-1][1] = max(gone[-1][1], end)
                else:
                    gone.append([start, end])
            edges = [0, *(x for span in gone for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in gone])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        left = pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(spans, kind), left], ["row", "spans", "kept"])


def _by_text(rows: DataFrame, what: Column, name: str) -> DataFrame:
    return rows.groupBy(F.col("id").alias("i"), F.col("mark").alias("m")).agg(F.collect_list(what).alias(name))


def without_repeats(docs: DataFrame, keep: list[str], as_text: bool = False) -> DataFrame:
    """(row, spans, kept): the ``keep`` columns as a struct, the removed spans, and the bytes or the text that stays."""
    texts = keyed(docs)
    found = texts.mapInArrow(find_segments, SEGMENTS)
    met = saved(found.repartition("name").sortWithinPartitions("name", "body", "n", "id", "mark", "at")
                .mapInArrow(meet_by_name, SEGMENTS).drop("body"), "repeats")
    asked = _by_text(met.where(F.col("kind") != COVERED), F.struct("name", "at", "n", "kind"), "asked")
    same = (F.col("id") == F.col("i")) & (F.col("mark") == F.col("m"))
    compared = texts.join(asked, same).select("id", "mark", "text", "asked")
    parts = compared.mapInArrow(fetch, "name long, id long, mark long, at int, part binary")
    more = (parts.repartition("name").sortWithinPartitions("name", "id", "mark", "at")
            .mapInArrow(compare_windows, "id long, mark long, at int, n int"))
    covered = _by_text(met.where(F.col("kind") == COVERED).select("id", "mark", "at", "n").unionByName(more), F.struct("at", "n"), "covered")
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    kinds = ", ".join(f"`{c}`: {docs.schema[c].dataType.simpleString()}" for c in keep)
    return (rows.join(covered, same, "left").select("row", "text", "covered")
            .mapInArrow(lambda batches: drop(batches, as_text),
                        f"row struct<{kinds}>, spans array<struct<start: int, end: int>>, kept {'string' if as_text else 'binary'}"))
