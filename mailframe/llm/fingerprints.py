"""Document fingerprints: Merkle trees over sentences, paragraphs and sections.

Lines are paragraphs, cut into sentences.  Long sentences, and text without any,
are cut further where the last few characters have a hash of a fixed kind, so
that an edit changes only what is near it.  A section ends after a paragraph whose
digest falls on a fixed value, so an edit moves no border but its own.  Each
node's digest covers those below it; equal roots mean equal texts, and where
roots differ, the branches that differ show which paragraphs were edited.

A fingerprint is the root, a colon, and the sentences' short digests, with a
dot after each paragraph and a slash after each section.  NULL texts are
empty; an empty text has a root of its own and no sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailframe.llm.hashing import mixed
from mailframe.llm.shared import pieces_of

SHORT = 8  # hex digits of a sentence
SECTION = 4  # paragraphs in a section, on average
DOCUMENTS_IN_PART = 5_000
SHORTEST, LONGEST = 32, 128  # characters of a part of a long sentence

_SENTENCE = re.compile(r"(?<=[.!?。]) ")
_NO_BLANK = re.compile(r"(?<=。)(?=.)")


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def _parts(sentence: str) -> list[str]:
    """The sentence in parts of at most LONGEST characters, cut by what stands before each cut."""
    if len(sentence) <= LONGEST:
        return [sentence]
    codes = np.frombuffer(sentence.encode("utf-32-le"), np.uint32).astype(np.uint64)
    last_three = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    cuts = [0]
    for end in [*(np.flatnonzero(mixed(last_three) % np.uint64(32) == 0) + 3).tolist(), len(sentence)]:
        while end - cuts[-1] > LONGEST:
            cuts.append(cuts[-1] + LONGEST)
        if end - cuts[-1] >= SHORTEST or end == len(sentence) > cuts[-1]:
            cuts.append(end)
    return [sentence[a:b] for a, b in zip(cuts, cuts[1:])]


def _leaves(paragraph: str) -> list[str]:
    """Sentences and their parts; a line break leads those that no blank parts from the one before."""
    found = []
    for sentence in _SENTENCE.split(paragraph):
        first, *others = [part for x in _NO_BLANK.split(sentence) for part in _parts(x)]
        found += [first, *("\n" + x for x in others)]
    return found


def fingerprint(text: str) -> str:
    """The text's Merkle tree, as a string."""
    root, section, shown = [], [], []
    for paragraph in text.split("\n") if text else []:
        leaves = [_digest(x.encode()) for x in _leaves(paragraph)]
        shown += [x.hex()[:SHORT] for x in leaves]
        shown.append(".")
        section.append(_digest(b"p" + b"".join(leaves)))
        if section[-1][0] % SECTION == 0:
            root.append(_digest(b"s" + b"".join(section)))
            section = []
            shown.append("/")
    if section:
        root.append(_digest(b"s" + b"".join(section)))
    return _digest(b"r" + b"".join(root)).hex() + ":" + "".join(shown)


def _sentences(print_: str) -> list[str]:
    return re.findall(f"[0-9a-f]{{{SHORT}}}", print_.partition(":")[2])


def likeness(one: str, other: str) -> float:
    """From 0 to 1: the part of both texts' sentences that they share; 1 only for equal texts."""
    if one.partition(":")[0] == other.partition(":")[0]:
        return 1.0
    a, b = _sentences(one), _sentences(other)
    shared = sum((Counter(a) & Counter(b)).values())
    return min(2 * shared / max(1, len(a) + len(b)), 1 - 1e-9)


def edited_paragraphs(one: str, other: str) -> list[int]:
    """Which paragraphs of the first text the second one lacks, from 0."""
    if one.partition(":")[0] == other.partition(":")[0]:
        return []
    sections = set(other.partition(":")[2].split("/"))
    there = {p for s in sections for p in s.split(".")}
    found, at = [], 0
    for section in one.partition(":")[2].split("/"):
        paragraphs = section.split(".")[:-1]
        if section not in sections:
            found += [at + i for i, p in enumerate(paragraphs) if p not in there]
        at += len(paragraphs)
    return found


def with_next(docs: DataFrame) -> DataFrame:
    """Documents in parts by descending id, each part closed by the first document of the next one.

    (part, borrowed, id, mark, doc_id, text), sorted.  NULL ids come last, equal ids in order of
    a hash of their texts.  Texts are moved once; the driver sees the parts' borders.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.xxhash64(text).alias("mark"), text.alias("text"))
    parts = -(-docs.count() // DOCUMENTS_IN_PART)
    borders = sorted(set(docs.select(docs["doc_id"].cast("double").alias("id")).approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    part = F.lit(0)
    if borders:
        inside = F.array(*[F.lit(int(b)) for b in borders])
        part = -F.size(F.filter(inside, lambda b: b < F.col("id")))
    rows = rows.withColumn("part", part)
    highest = rows.groupBy("part").agg(F.max("id").alias("id"))
    first = Window.partitionBy("part").orderBy("mark")
    heads = rows.join(F.broadcast(highest), ["part", "id"]).withColumn("n", F.row_number().over(first)).where("n = 1").drop("n")
    order = Window.orderBy("part")
    before = highest.select("part", F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy())).alias("of"))
    borrowed = heads.join(F.broadcast(before), "part").select(F.col("of").alias("part"), F.lit(1).alias("borrowed"), "id", "mark", "doc_id", "text")
    return (rows.select("part", F.lit(0).alias("borrowed"), "id", "mark", "doc_id", "text").unionByName(borrowed)
            .repartition("part").sortWithinPartitions("part", "borrowed", F.desc("id"), "mark"))


def compare(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document.

    The edited text has its last half replaced by the start of the next document.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = ["long", "long", "string", "string", "string", "double", "double"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in pieces_of(batches, "text"):
            out = []
            for part, borrowed, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "borrowed", "doc_id", "text"))):
                own = fingerprint(text)
                if held and held[0] == part:
                    _, last_id, last, last_print = held
                    half = len(last) // 2
                    edited = last[:len(last) - half] + text[:half]
                    edited_print = fingerprint(edited)
                    out.append((last_id, len(last), sha256(edited.encode()).hexdigest(), last_print, edited_print,
                                likeness(last_print, edited_print), likeness(last_print, own)))
                held = None if borrowed else (part, doc_id, text, own)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], {"long": pa.int64(), "double": pa.float64()}.get(k, pa.string()))
                                              for i, k in enumerate(kinds)], names)

    return with_next(docs).select("part", "borrowed", "doc_id", "text").mapInArrow(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
