"""Periodic runs, ranked search and toxicity scores against plain versions."""
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from mailframe.llm import periods, ranked_search, toxicity


def plain_runs(words, least=6, repeats=4):
    """Every maximal stretch of each smallest period, by trying all periods at all places."""
    found = {}
    n = len(words)
    for q in range(1, n // repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, repeats * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_runs_match_a_search_of_all_periods(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(150)]
    texts += [" ".join((rng.choices("abcdefgh", k=rng.randint(1, 9)) * 30)[:rng.randint(5, 150)] + rng.choices("abc", k=9)) for _ in range(150)]
    texts += ["", None, " \n ", "x " * 5, "x " * 6, "é\t" * 700, "a b a b a b a", "a b a b a b a b", "long " * 30_000, "a b c d"]
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts += [" ".join(fibonacci[-1]), " ".join(fibonacci[-1][:300]) * 5]
    got = {r.doc_id: r for r in periods.collapse(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) == 30_000:
            assert [tuple(r) for r in got[i].runs] == [(0, 30_000, 1)] and got[i].collapsed == "long"
            continue
        want = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == want, text
        gone = {k for a, size, q in want for k in range(a + q, a + size)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def plain_search(docs, items, k):
    """The scoring formulas, applied to every pair."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in term.findall(text or "")]
    held = [(i, Counter(terms(t))) for i, t in docs]
    N, L = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in held:
            if not c:
                continue
            m = 10 + (90 * sum(c.values()) * N) // L
            s = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 8 * m)) for w in set(terms(text)) if w in c)
            if s > 0:
                scores.append((-s, i))
        out[item] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def test_search_finds_the_best_of_all_documents(spark, docs, invented):
    texts = [(i, t) for i, t, *_ in invented]
    rng = random.Random(2)
    long = " ".join(t for _, t in texts[:40] if t)
    items = [(n, " ".join(rng.sample((t or "x").split(), min(12, len((t or "x").split()))))) for n, (_, t) in enumerate(rng.sample(texts, 40)) if t]
    items += [(900, long), (901, ""), (902, None), (903, "nowhere-found"), (904, "ß\0€ 漢字"), (905, "A-b C_d")]
    got = {}
    for r in ranked_search.rank(docs, spark.createDataFrame(items, "item_id long, text string"), 10).orderBy("item_id", "rank").collect():
        assert r.rank == len(got.setdefault(r.item_id, [])) + 1
        got[r.item_id].append((r.doc_id, r.score))
    assert got == {i: best for i, best in plain_search(texts, items, 10).items() if best}


def test_blocks_of_items_give_the_same(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, f"{w} other") for i, w in enumerate("abcdeé")] + [(0, "more words")], "item_id int, text string")
    want = sorted(map(tuple, ranked_search.rank(docs, items, 3).collect()))
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 4)
    assert sorted(map(tuple, ranked_search.rank(docs, items, 3).collect())) == want


def invented_labels():
    """Made-up texts: toxic ones hold forms of two invented insults, clean ones use one of them in a harmless phrase."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdelmnorst", k=rng.randint(3, 8))) for _ in range(600)]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(20, 200))
        toxic = i % 6 == 0
        if toxic:
            for _ in range(rng.randint(2, 5)):
                text.insert(rng.randrange(len(text)), rng.choice(["zgrumpf", "Zgrumpfen", "ZGRUMPF!", "vlirtig", "vlirtiger"]))
        elif i % 30 == 1:
            text.insert(rng.randrange(len(text)), "vlirtig blossom")
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_toxic_texts_are_told_from_clean_ones(spark):
    rows = invented_labels()
    lexicon = toxicity.learn(spark.createDataFrame([r for r in rows if r[0] % 5], "doc_id long, text string, toxic int"))
    assert any(" zgrumpf".startswith(x) for x in lexicon.weights) and "vlirtig blossom" in lexicon.exceptions
    odd = [(2000, None, 0), (2001, "", 0), (2002, "you zgrυmpf and zgrumρf vl1rt1g", 1), (2003, "vlirtig blossom", 0)]
    tests = [r for r in rows if r[0] % 5 == 0] + odd
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(tests, "doc_id long, text string, toxic int"), lexicon).collect()}
    assert all(0 <= x <= 1 for x in got.values()) and len(got) == len(tests)
    assert [i for i, _, toxic in tests if (got[i] >= 0.5) != bool(toxic)] == []


def test_search_runs_and_scores_of_odd_rows(spark, odd_docs, no_docs):
    n = odd_docs.count()
    assert periods.collapse(odd_docs).count() == n and periods.collapse(no_docs).count() == 0
    none = toxicity.learn(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.score(odd_docs, none).count() == n and toxicity.score(no_docs, none).count() == 0
    items = spark.createDataFrame([(1, "a b c d"), (None, "id")], "item_id long, text string")
    assert ranked_search.rank(no_docs, items).count() == 0
    assert ranked_search.rank(odd_docs, items).where("score <= 0 or rank > 10").count() == 0
    assert ranked_search.rank(odd_docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
