"""Quality rules, URL rules, shards and source mixes against plain versions and their own promises."""
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from mailframe.llm import mixing, quality, sharding, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_quality_counts(docs, invented, spark):
    texts = [t for _, t, *_ in invented] + ["a b c d e f g h " * 3 + "z #<|>", "one two\none two\n \none two \n", "k " * 8, "k " * 9]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r.c) for r in rows.select("doc_id", quality.counts(F.col("text")).alias("c")).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_outliers_go_and_ordinary_documents_stay(spark):
    plain = [(i, " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(100 + i % 50)), "en", f"s{i % 2}") for i in range(400)]
    junk = [(1000 + i, " ".join(f"{'#$%' * 9}{i}x{k}" for k in range(60)), "en", f"s{i % 2}") for i in range(30)]
    frame = spark.createDataFrame(plain + junk, "doc_id long, text string, lang string, source string")
    measured = quality.measure(frame)
    verdict = {r.doc_id: r.kept for r in quality.judge(measured, quality.learn(measured)).collect()}
    assert all(verdict[i] for i, *_ in plain) and not any(verdict[i] for i, *_ in junk)
    assert {r.doc_id for r in quality.keep_good(frame).collect()} == {i for i, *_ in plain}


def test_quality_of_odd_rows(odd_docs, no_docs):
    measured = quality.measure(odd_docs)
    assert quality.judge(measured, quality.learn(measured)).count() == odd_docs.count()
    assert quality.keep_good(odd_docs).columns == odd_docs.columns
    assert quality.keep_good(no_docs).count() == 0


RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_verdicts(spark):
    urls = ["http://A.Example.org/es/x", "http://example.org/en/12?q#/es/", "https://x.com/de/", "https://x.com/fr/a://b", "https://notexample.org/es/",
            "http://org/", "http://org", "http://a.com?x=/de/", "no url", "", None, "://", "http://a..org/é/1", "http://u@h.org:80/de/", "http://x.com/de/"] * 2
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert url_rules.judge(spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string"), []).first().verdict == "allow"


def test_shards_are_near_equal_and_their_slots_gapless(spark, odd_docs, no_docs):
    rows = [(i, "é" * (50 + i * 37 % 900), "en" if i % 3 else None, "hot" if i % 2 else f"s{i % 11}") for i in range(6000)]
    got = sharding.assign(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 24).collect()
    held, slots = Counter(), defaultdict(list)
    for r in got:
        text = rows[r.doc_id][1].encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        held[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and set(held) == set(range(24))
    assert max(held.values()) < 1.05 * min(held.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.assign(odd_docs, 24).count() == odd_docs.count()
    assert sharding.assign(no_docs, 24).count() == 0


def plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2.0 * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_its_targets(docs, invented):
    rows = mixing.mix(docs, (5, 2, 1), 1.5).collect()
    sizes = Counter()
    for _, t, _, s, _ in invented:
        sizes[s] += len(WORD.findall(t or ""))
    want, taken = plain_targets(sizes), Counter()
    for r in rows:
        assert 0 <= r.copies <= 2 and r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * (1 + want[r.source])
        taken[r.source] += r.copies * r.size
    assert len(rows) == len(invented)
    assert all(abs(taken[s] - want[s]) <= 0.01 * sizes[s] + 1 for s in sizes)
    again = {(r.doc_id, r.copies) for r in mixing.mix(docs.repartition(3, "text"), (5, 2, 1), 1.5).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}
    assert mixing.repeat(docs, (5, 2, 1), 1.5).count() == sum(r.copies for r in rows)


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix(odd_docs, (5, 2, 1), 1.5).count() == odd_docs.count()
    assert mixing.repeat(odd_docs, (5, 2, 1), 1.5).columns == odd_docs.columns
    assert mixing.mix(no_docs, (5, 2, 1), 1.5).count() == 0
