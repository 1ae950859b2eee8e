"""Byte-pair encoding of whole texts, and decoding back to text.

Encoding splits texts into chunks at blanks, keeps a table of the distinct
chunks a task has met, encodes each of them once with the tokenizer, and
joins the ids back to the texts by position.  Decoding joins ids with the
vocabulary's pieces and puts the pieces' bytes together.

NULL texts count as empty and have no ids.  Rows keep their number and ids,
repeated rows included; the tokenizer file's truncation and padding are unused.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mailframe.llm.shared import pieces_of
from mailframe.llm.vocabulary import kept_table, library_table


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids): the token ids of every whole text."""
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: encoded_batches(batches, tokenizer_json), "doc_id long, ids array<int>")


def encoded_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    table = kept_table("ids", tokenizer_json, library_table)
    for batch in pieces_of(batches, "text"):
        values, counts = table.look_up(batch.column("text").fill_null(""))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), id_lists(values, counts)], ["doc_id", "ids"])


def id_lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()))


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary; ids without a piece have none."""
    spec, letters = json.loads(tokenizer_json), byte_letters()
    vocab = dict(spec["model"]["vocab"]) | {x["content"]: x["id"] for x in spec["added_tokens"]}
    table = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        known = all(c in letters for c in token)
        table[i] = bytes(letters[c] for c in token) if known else token.encode()
    return table


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, ids, text): ids joined with their pieces; broken UTF-8 gives U+FFFD, as do NULL lists no text."""
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: decoded_batches(batches, tokenizer_json), DECODED)


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """What ``decode`` gives for ``encode``, with both done by one Python worker for each task."""
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: decoded_batches(encoded_batches(batches, tokenizer_json), tokenizer_json), DECODED)


DECODED = "doc_id long, ids array<int>, text string"


def decoded_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    table = pa.array(pieces(tokenizer_json), pa.large_binary())
    for batch in batches:
        lists = batch.column("ids")
        joined = table.take(lists.flatten())
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
        data = memoryview(joined.buffers()[2] or b"")
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        bounds = offsets[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)] if len(joined) else [0] * (len(sizes) + 1)
        texts = [bytes(data[a:b]).decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(texts, pa.string())],
                                         ["doc_id", "ids", "text"])
