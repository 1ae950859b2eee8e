"""Near duplicates and repeated passages against plain comparisons of all texts."""
import hashlib
import random
import re

import corpus_pipeline
from mailframe.llm import near_duplicates, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = WORD.findall(folded)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def plain_components(rows):
    sets = [(i, shingles(t)) for i, t, *_ in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


def test_components_are_those_of_all_pairs(docs, invented):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.components(docs).collect()}
    want = plain_components(invented)
    assert got == want
    assert len({c for _, c in want.values()}) < len(want) - 50


def test_many_near_copies_of_one_text(spark):
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i % 190] + [f"edit{i}"] + base[i % 190 + 1:])) for i in range(400)]
    got = near_duplicates.components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 400


def test_a_family_on_both_sides_of_the_threshold(spark, monkeypatch):
    """Made-up edits of one text: some link only through others, many are linked with none."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 3_000)
    rng, base, rows = random.Random(8), [f"w{i}" for i in range(150)], []
    for i in range(240):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(1, 7)):
            words[at] = f"edit{rng.randrange(4)}"
        rows.append((i, " ".join(words)))
    got = near_duplicates.components(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    want = plain_components(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert 20 < len({c for _, c in want.values()}) < 220


def test_pairs_that_meet_are_checked_whatever_their_signatures(spark):
    """Made-up texts with 81 % of their shingles in common, whose signatures differ in half of their places."""
    words = [f"7214.{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:90] + [f"new{i}" for i in range(10)]))]
    got = near_duplicates.components(spark.createDataFrame(rows, "doc_id long, text string"), percent=80).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1}


def test_the_corpus_keeps_one_of_two_texts_that_are_four_fifths_alike(spark):
    """Made-up texts: the second has 83 % of its shingles in common with the first, the third 78 %."""
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words[:100 - new] + [f"new{i}.{k}" for k in range(new)])) for i, new in ((1, 0), (2, 9), (3, 12))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = near_duplicates.components(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert all(r.component_id is None for r in got if r.doc_id is None)
    assert near_duplicates.components(no_docs).count() == 0
    kept = near_duplicates.keep_first(odd_docs)
    assert kept.columns == odd_docs.columns and 0 < kept.count() < odd_docs.count()


def plain_repeats(rows, size=100):
    seen, out = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - size + 1):
            window = data[at:at + size]
            if window in seen:
                gone[at:at + size] = b"\1" * size
            seen.add(window)
        out[i] = (gone.count(1), bytes(b for b, g in zip(data, gone) if not g))
    return out


def removed(frame):
    return {r.row.doc_id: (sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in frame.collect()}


def test_repeats_are_those_of_all_windows(docs, invented):
    want = plain_repeats(invented)
    assert removed(repeats.without_repeats(docs, ["doc_id"])) == want
    assert sum(n > 0 for n, _ in want.values()) > 40


def test_names_with_many_segments_are_compared_window_by_window(docs, invented):
    columns = list(repeats.SEGMENT_TYPES)
    found = docs.transform(repeats.keyed).mapInArrow(repeats.find_segments, repeats.SEGMENTS).toArrow()
    found = found.sort_by([(c, "ascending") for c in ("name", "body", "n", "id", "mark", "at")]).combine_chunks().select(columns)
    batches = [b for b in found.to_batches(max_chunksize=37)]
    whole = [b for b in repeats.meet_by_name(iter(batches))]
    before, repeats.MANY = repeats.MANY, 2
    try:
        dealt = [b for b in repeats.meet_by_name(iter(batches))]
    finally:
        repeats.MANY = before

    def rows(parts, kinds):
        return sorted((r["id"], r["at"], r["n"]) for b in parts for r in b.to_pylist() if r["kind"] in kinds)
    assert rows(whole, {repeats.COVERED}) == rows(dealt, {repeats.COVERED})
    assert set(rows(whole, {repeats.COMPARE})) <= set(rows(dealt, {repeats.COMPARE, repeats.SCATTER}))
    assert rows(dealt, {repeats.SCATTER})
    texts = {i: (t or "").encode() for i, t, *_ in invented}
    asked = [r for b in dealt for r in b.to_pylist() if r["kind"] == repeats.SCATTER]
    import pyarrow as pa
    one = asked[0]
    batch = pa.RecordBatch.from_pylist([{"id": one["id"], "mark": one["mark"], "text": texts[one["id"]].decode(), "asked": [one]}])
    parts = [r for b in repeats.fetch(iter([batch])) for r in b.to_pylist()]
    assert [r["part"] for r in parts] == [texts[one["id"]][one["at"] + i:one["at"] + i + 100] for i in range(one["n"])]


def test_repeats_in_odd_rows(odd_docs, no_docs):
    rows = repeats.without_repeats(odd_docs, odd_docs.columns, as_text=True).collect()
    assert len(rows) == odd_docs.count()
    by_row = {}
    for r in rows:  # rows that repeat id and text share their result
        by_row.setdefault((r.row.doc_id, r.row.text), set()).add(hashlib.sha256(r.kept.encode()).hexdigest())
    assert all(len(x) == 1 for x in by_row.values())
    assert repeats.without_repeats(no_docs, ["doc_id"]).count() == 0


def test_different_passages_around_one_phrase_stay(spark):
    """Made-up texts around one phrase, whose hashes agree in their low 32 bits."""
    rows = [(k, f"{k:038d}a shared phrase 00238083{k * 7919:038d}") for k in (18448, 119611, 55520, 262758)]
    got = removed(repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), ["doc_id"]))
    assert got == {i: (0, text.encode()) for i, text in rows}


def test_texts_without_an_id_are_told_apart(spark):
    """Made-up texts whose 32-bit hashes agree; only the first repeats itself."""
    passage = " ".join(f"word{i}" for i in range(20))
    texts = [f"{passage} {passage} 5234", " ".join(f"other{i}" for i in range(50)) + " 71056"]
    frame = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    got = {r.row.text: bytes(r.kept) for r in repeats.without_repeats(frame, ["text"]).collect()}
    assert got[texts[1]] == texts[1].encode() and len(got[texts[0]]) < len(texts[0])
