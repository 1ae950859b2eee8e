"""Token operators against the tokenizers library on whole texts."""
import json
import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mailframe.llm import bpe, token_counts, token_files
from mailframe.llm.vocabulary import ChunkTable, by_pieces, library_table, piece_encoder, splitting_expression


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        text = file.read()
    return text, Tokenizer.from_str(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_whole_texts(docs, invented, name):
    spec, library = tokenizer(name)
    got = {r.doc_id: r.ids for r in bpe.encode(docs, spec).collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t, *_ in invented}


def test_decoding_gives_the_text_back(docs, invented):
    spec, library = tokenizer("byte_bpe_50k.json")
    rows = bpe.decode(bpe.encode(docs, spec), spec).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t, *_ in invented}


def test_decoding_of_single_ids_is_the_library_s(spark):
    spec, library = tokenizer("byte_bpe_50k.json")
    lists = [[i] for i in range(0, 50257, 97)] + [[50256, 0], [138, 96], [138], []]
    rows = spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>")
    got = {r.doc_id: r.text for r in bpe.decode(rows, spec).collect()}
    assert got == {i: library.decode(x, skip_special_tokens=False) for i, x in enumerate(lists)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_are_those_of_whole_texts(docs, invented, name):
    spec, library = tokenizer(name)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, spec).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in invented}


def test_token_files_hold_all_ids_in_order(spark, docs, invented):
    spec, library = tokenizer("word_bpe_49k.json")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ids"
    token_files.write(docs, path, spec, end_id=1)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.checksums(token_files.read(spark, path)).collect()}
    want, start = {}, 0
    for i, t, *_ in invented:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


def test_tokens_of_odd_rows(spark, odd_docs, no_docs):
    spec, _ = tokenizer("word_bpe_49k.json")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, frame in enumerate((odd_docs, no_docs)):
        n = frame.count()
        assert bpe.decode(bpe.encode(frame, spec), spec).count() == n
        assert token_counts.count_tokens(frame, spec).count() == n
        token_files.write(frame, f"{path}/{i}", spec, end_id=1)
        assert token_files.read(spark, f"{path}/{i}").count() == n


def test_a_full_table_gives_up_rare_words_and_stays_right():
    table = ChunkTable(lambda fresh: [[len(x), ord(x[-1])] for x in fresh], lead=False, limit=20)
    for turn in range(12):
        texts = [" ".join(f"w{k}" for k in (1, 2, 3, turn * 10 + i)) for i in range(10)]
        values, counts = table.look_up(texts)
        assert values.tolist() == [v for t in texts for x in t.split(" ") for v in (len(x), ord(x[-1]))]
        assert counts.tolist() == [8] * 10
        assert len(table.slots) <= 40 and "w1" in table.slots


def test_words_that_differ_in_case_or_punctuation_are_encoded_once():
    spec, _ = tokenizer("word_bpe_49k.json")
    seen = []
    work = by_pieces(splitting_expression(json.loads(spec)), ["<|end|>"], lambda x: seen.extend(x) or [[len(p)] for p in x],
                     lambda x: [[-1] for _ in x])
    assert [list(x) for x in work(["Word,", "(word)", "a<|end|>", "WORD", "\u03a3"])] == [[4, 1], [1, 4, 1], [-1], [4], [-1]]
    assert sorted(seen) == ["(", ")", ",", "word"]


def test_chunks_encoded_by_pieces_have_the_ids_of_the_library():
    spec, library = tokenizer("word_bpe_49k.json")
    # made up to hold what splits, joins or changes letters
    odd = ["It's", "I'LL!?", "a\nB\t\x0bc", "x<|endoftext|>y", "<|ENDOFTEXT|>", "J\u030c.", "\u00c9t\u00e9,", "\u00df\u00d7\u00b52", "\x00a\x1f", "a1b22", ""]
    values, counts = library_table(spec).look_up(odd)
    assert [x.tolist() for x in np.split(values, np.cumsum(counts)[:-1])] == [library.encode(x, add_special_tokens=False).ids for x in odd]


def test_pieces_need_the_vocabulary_alone():
    spec, library = tokenizer("word_bpe_49k.json")
    pieces = ["word", "\u00e9t\u00e9", "\u00df\u00ff", "(!?", "7", "thertibleness"]
    assert piece_encoder(library)(pieces) == [library.encode(x, add_special_tokens=False).ids for x in pieces]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_arrow_texts_with_runs_of_blanks_have_the_ids_of_the_library(name):
    spec, library = tokenizer(name)
    texts = ["one two", "", " lead", "two  blanks \n line", "end ", "\u3000 wide \u00a0 space", "tab\t\tone two"]
    table = library_table(spec)
    for _ in range(2):  # from the tokenizer, then from the table
        values, counts = table.look_up(pa.array(texts))
        assert [x.tolist() for x in np.split(values, np.cumsum(counts)[:-1])] == [library.encode(x, add_special_tokens=False).ids for x in texts]
