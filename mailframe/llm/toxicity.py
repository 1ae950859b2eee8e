"""Toxicity scores from a weighted lexicon that is learned from labelled texts.

Texts are folded first: lower case, letters of other scripts that look like
Latin ones and digits that stand for letters replaced, punctuation dropped.  The
lexicon holds word beginnings, so that it also meets inflected forms.  An
Aho-Corasick automaton finds all of them in one pass over a text.  Phrases
of two words in which a word is harmless (exceptions) are matched by the same
automaton and take the word inside them out.  What is left is added up by
weight, set against the text's length, and turned into a score from 0 to 1.

``learn`` reads a sample of the labelled texts; its size is a parameter.  Rows
without a label are left out.  NULL and empty texts match nothing and have the
score of a text without matches.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.llm.shared import cut, pieces_of

# Cyrillic and Greek letters and the Latin letters that they look like
LOOKALIKES = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
              "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
              "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
# Digits and signs and the letters that they are written for
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’…¡¿–—"
_FOLDED = str.maketrans(LOOKALIKES | DIGITS | dict.fromkeys(PUNCTUATION, " "))

SAMPLE = 20_000  # labelled texts that a lexicon is learned from, about
STEM_LETTERS = range(4, 13)
LEAST_TEXTS = 5  # toxic texts that a lexicon entry, or harmless ones that an exception, is found in
LEAST_EVIDENCE = 15.0  # log-likelihood ratio of an entry
MOST_ENTRIES = 5_000


@dataclass
class Lexicon:
    """Word beginnings (after a blank) with their weights, harmless phrases, and how a score follows from both."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    factors: tuple[float, float] = (1.0, 0.0)
    offset: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(stem, (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(found):
            found.make_automaton()
        return found


def fold(text: str | None) -> str:
    """The folded words of a text, with a blank before and after each."""
    return " " + " ".join((text or "").lower().translate(_FOLDED).split()) + " "


def hits(automaton: ahocorasick.Automaton, folded: str) -> list[tuple[int, float]]:
    """Place and weight of the lexicon entries in a folded text, less those inside an exception."""
    if not len(automaton):
        return []
    found = [(end + 1 - size, end + 1, weight) for end, (size, weight) in automaton.iter(folded)]
    free = [(a, b) for a, b, weight in found if weight is None]
    return [(a, w) for a, b, w in found if w is not None and not any(x <= a and b <= y for x, y in free)]


def measures(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
    """How much a text matches, at all and for its length."""
    folded = fold(text)
    total = sum(weight for _, weight in hits(automaton, folded))
    return math.log1p(total), math.log1p(100 * total / max(folded.count(" ") - 1, 1))


def stems(folded: str) -> set[str]:
    """Every beginning of every word, and whole words, each after a blank."""
    words = set(folded.split())
    return {" " + w[:n] for w in words for n in STEM_LETTERS if n <= len(w)} | {f" {w} " for w in words if len(w) > 2}


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["entry", "texts"])


def count_texts(texts: DataFrame, entries_of) -> DataFrame:
    """(entry, texts): in how many texts each entry occurs; ``entries_of`` gives the entries of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(entries_of(text))
                if len(counts) > 200_000:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    return texts.select("text").mapInArrow(run, "entry string, texts long").groupBy("entry").agg(F.sum("texts").alias("texts"))


def evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> tuple[float, float]:
    """Log-likelihood ratio and log of the ratio of rates, for an entry in so many toxic and clean texts."""
    share = (toxic + clean) / (all_toxic + all_clean)
    parts = [(toxic, all_toxic * share), (clean, all_clean * share),
             (all_toxic - toxic, all_toxic * (1 - share)), (all_clean - clean, all_clean * (1 - share))]
    ratio = 2 * sum(seen * math.log(seen / due) for seen, due in parts if seen and due)
    return ratio, math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))


def choose(counts: Iterable[tuple[str, int, int]], all_toxic: int, all_clean: int) -> dict[str, float]:
    """The entries with most evidence; of beginnings that continue one another only the best."""
    rated = [(*evidence(t, c, all_toxic, all_clean), entry) for entry, t, c in counts]
    rated = [x for x in rated if x[0] >= LEAST_EVIDENCE and x[1] > 1]
    rated.sort(key=lambda x: (-round(x[0], 6), x[2].endswith(" "), -len(x[2]), x[2]))
    chosen: dict[str, float] = {}
    begun: set[str] = set()
    for _, weight, entry in rated:
        starts = {entry[:n] for n in range(2, len(entry) + 1)}
        if len(chosen) < MOST_ENTRIES and entry not in begun and not any(x in chosen for x in starts):
            chosen[entry] = weight
            begun |= starts
    return chosen


def phrases(automaton: ahocorasick.Automaton, text: str | None) -> set[str]:
    """Each match with the word before it, and with the word after it."""
    folded, found = fold(text), set()
    for at, _ in hits(automaton, folded):
        end = folded.index(" ", at + 1)
        before, after = folded.rfind(" ", 0, at), folded.find(" ", end + 1)
        found |= {folded[before + 1:end]} if before >= 0 else set()
        found |= {folded[at + 1:after]} if after >= 0 else set()
    return found


def learn(labelled: DataFrame, exceptions: Iterable[str] = ()) -> Lexicon:
    """A lexicon from rows of (text, toxic); ``exceptions`` adds harmless phrases of folded words."""
    known = cut(labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
                .where("toxic in (0, 1)").repartition(labelled.sparkSession.sparkContext.defaultParallelism))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic, clean = known.where("toxic = 1"), known.where("toxic = 0")
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({}, set(exceptions), (0.0, 0.0), math.log((n_toxic + 0.5) / (n_clean + 1.5)))
    often = {r.entry: r.texts for r in count_texts(toxic, lambda t: stems(fold(t))).where(F.col("texts") >= LEAST_TEXTS).collect()}
    elsewhere = {r.entry: r.texts for r in count_texts(clean, lambda t: stems(fold(t)) & often.keys()).collect()}
    lexicon = Lexicon(choose([(e, t, elsewhere.get(e, 0)) for e, t in often.items()], n_toxic, n_clean), set(exceptions))

    def phrases_of(text: str | None, kept: list = []) -> set[str]:
        kept = kept or [lexicon.automaton()]
        return phrases(kept[0], text)

    harmless = count_texts(clean, phrases_of).where(F.col("texts") >= LEAST_TEXTS)
    harmful = count_texts(toxic, phrases_of).withColumnRenamed("texts", "toxic_texts")
    seen = harmless.join(harmful, "entry", "left").where(
        F.coalesce("toxic_texts", F.lit(0)) / n_toxic < 0.5 * F.col("texts") / n_clean).select("entry").collect()
    lexicon.exceptions |= {r.entry for r in seen}
    rows = cut(_measured(known, lexicon, ["toxic"]).select("toxic", array_to_vector("measures").alias("features")))
    fitted = LogisticRegression(labelCol="toxic", regParam=1e-3, maxIter=50).fit(rows)
    lexicon.factors, lexicon.offset = tuple(float(x) for x in fitted.coefficients), float(fitted.intercept)
    return lexicon


def _measured(texts: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    rows = texts.select(*keep, F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in pieces_of(batches, "text"):
            values = [measures(automaton, text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(values, pa.list_(pa.float64()))], [*keep, "measures"])

    types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(run, f"{types}, measures array<double>")


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score): from 0 to 1, higher for texts that are more likely toxic."""
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    (first, second), offset = lexicon.factors, lexicon.offset
    logit = F.lit(offset) + F.lit(first) * F.col("measures")[0] + F.lit(second) * F.col("measures")[1]
    return _measured(rows, lexicon, ["doc_id"]).select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))
