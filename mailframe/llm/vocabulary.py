"""Tables of distinct words, built while texts stream through a worker.

A text is cut at blanks into chunks that a tokenizer treats alone, so what a
tokenizer makes of a text is what it makes of its chunks, one after another.
Each distinct chunk is worked out once and kept with its values; texts then
take the values of their chunks by position.  A worker keeps its table from
task to task.  A full table gives up its rare chunks, so memory is bounded and
the frequent words stay known.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from itertools import chain, compress
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

TABLE_LIMIT = 400_000  # chunks, about 50 bytes each
WORKED_AT_ONCE = 4_000  # what a tokenizer returns for a word is far larger than its ids

# A blank with white space (or the end) on both sides is part of a longer run.
_SPACE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_IN_RUN = rf"^ |[{_SPACE}] (?:[{_SPACE}]|$)"
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def chunks(texts: pa.StringArray) -> pa.ListArray:
    """Cut texts before single blanks; the blank itself is left out."""
    in_run = pc.match_substring_regex(texts, _IN_RUN)
    if not pc.any(in_run).as_py():
        return pc.split_pattern(texts, " ")
    alone = pc.split_pattern(texts.filter(pc.invert(in_run)), " ")
    others = pa.array([_BETWEEN_WORDS.split(x) for x in texts.filter(in_run).to_pylist()], alone.type)
    flags = in_run.to_numpy(zero_copy_only=False)
    place = np.where(flags, len(alone) + np.cumsum(flags) - 1, np.cumsum(~flags) - 1)
    return pa.concat_arrays([alone, others]).take(pa.array(place))


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _taken(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and lengths, one after another."""
    return values[np.repeat(starts - _starts(lengths), lengths) + np.arange(lengths.sum())]


class ChunkTable:
    """Distinct chunks with the integers that ``work`` gives for each of them.

    ``lead`` says that a chunk inside a text starts with the blank before it,
    as byte-level vocabularies have it; a text's first chunk does not.
    Chunks are Arrow strings, compared by the batch and not one by one.
    """

    def __init__(self, work: Callable[[list[str]], list[Sequence[int]]], lead: bool, limit: int = TABLE_LIMIT):
        self.work, self.lead, self.limit = work, lead, limit
        self.known = pa.array([], pa.string())
        self.lengths = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.int32)
        self.uses = np.zeros(0, np.int64)

    @property
    def slots(self) -> dict[str, int]:
        """Where each chunk stands in the table."""
        return {chunk: slot for slot, chunk in enumerate(self.known.to_pylist())}

    def _give_up_rare(self) -> None:
        """Keep the most used chunks, half the limit and half the bytes at most, and none that was used once."""
        order = np.argsort(-self.uses, kind="stable")[:self.limit // 2]
        order = order[self.uses[order] > 1]
        sizes = np.cumsum(pc.binary_length(self.known).to_numpy()[order])
        keep = np.sort(order[sizes <= 16 * self.limit])
        self.values = _taken(self.values, _starts(self.lengths)[keep], self.lengths[keep])
        self.lengths, self.uses = self.lengths[keep], self.uses[keep] // 2
        self.known = self.known.take(pa.array(keep))

    def look_up(self, texts: list[str] | pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all texts in a row, and how many each text has."""
        parts = chunks(pa.array(texts, pa.string()) if isinstance(texts, list) else texts)
        counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        found = parts.flatten()
        if self.lead and len(found):  # no other chunk starts with a blank
            first = np.zeros(len(found), bool)
            first[_starts(counts)] = True
            first = pa.array(first)
            found = pc.replace_with_mask(found, first, pc.binary_join_element_wise("", found.filter(first), " "))
        values, lengths = self.values_of(found)
        return values, np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])])

    def values_of(self, found: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all these chunks in a row, and how many each chunk has."""
        if len(self.known) > self.limit or (pc.sum(pc.binary_length(self.known)).as_py() or 0) > 32 * self.limit:
            self._give_up_rare()
        found = found.dictionary_encode()
        slots = self._slots_of(found.dictionary)[found.indices.to_numpy()]
        self.uses += np.bincount(slots, minlength=len(self.uses))
        lengths = self.lengths[slots]
        return _taken(self.values, _starts(self.lengths)[slots], lengths), lengths

    def _slots_of(self, distinct: pa.StringArray) -> np.ndarray:
        """The slots of distinct chunks; new ones are worked out and added."""
        slots = pc.index_in(distinct, value_set=self.known)
        new = slots.is_null()
        fresh = distinct.filter(new)
        slots = slots.fill_null(0).to_numpy().astype(np.int64)
        slots[new.to_numpy(zero_copy_only=False)] = np.arange(len(self.known), len(self.known) + len(fresh))
        real = fresh.to_numpy(zero_copy_only=False).tolist()
        if self.lead:
            real = [x[1:] if x[:1] == " " else " " + x for x in real]
        made = self.work(real) if real else []
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, made), np.int64, len(made))])
        self.values = np.concatenate([self.values, np.fromiter(chain.from_iterable(made), np.int32)])
        self.uses = np.concatenate([self.uses, np.zeros(len(fresh), np.int64)])
        self.known = pa.concat_arrays([self.known, fresh])
        return slots


_kept: dict[tuple[str, str], ChunkTable] = {}


def kept_table(kind: str, tokenizer_json: str, make: Callable[[str], ChunkTable]) -> ChunkTable:
    """This worker's table for a tokenizer, from an earlier task if there was one."""
    key = (kind, hashlib.sha256(tokenizer_json.encode()).hexdigest())
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(tokenizer_json)
    return _kept[key]


# ASCII without most control characters, and the accented letters of Western Europe
PLAIN = re.compile("[\t\n\f\r -~À-ÖØ-öø-ÿ]*")
APART = "\v"  # stands between plain chunks

Encode = Callable[[list[str]], list[Sequence[int]]]


def splitting_expression(file: dict) -> str | None:
    """How a tokenizer file splits lower-cased text of PLAIN characters, if it splits by an expression and no more."""
    def steps(part: dict | None, inner: str) -> list[dict]:
        return (part or {}).get(inner) or []

    normal = steps(file.get("normalizer"), "normalizers")
    splits = steps(file.get("pre_tokenizer"), "pretokenizers")
    blanks = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    if normal != [{"type": "NFC"}, blanks, {"type": "Lowercase"}] or [x["type"] for x in splits] != ["Split", "ByteLevel"]:
        return None
    split, level = splits
    if (split["behavior"], split["invert"], level["add_prefix_space"], level["use_regex"]) != ("Removed", True, False, False):
        return None
    found = split["pattern"].get("Regex", "").replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9")
    if not found or r"\p" in found or APART in "".join(re.findall(found, f"a1.{APART * 2}b1.{APART}", re.ASCII)):
        return None
    return found


def by_pieces(expression: str, apart: list[str], encode_piece: Encode, encode: Encode) -> Encode:
    """Encode plain chunks piece by piece, each distinct piece once: ``Word,`` and ``(word)`` share ``word``.

    Other chunks, and those with a text of ``apart`` in them, are encoded whole.
    """
    pieces = re.compile(f"{APART}|{expression}", re.ASCII).findall
    known = ChunkTable(encode_piece, lead=False)

    def work(fresh: list[str]) -> list[Sequence[int]]:
        together = APART.join(fresh)
        held = [a for a in apart if a in together]
        plain = [PLAIN.fullmatch(x) is not None for x in fresh]
        if held:
            plain = [p and not any(a in x for a in held) for p, x in zip(plain, fresh)]
        found = pa.array(pieces(APART.join(compress(fresh, plain)).lower()), pa.string())
        between = pc.equal(found, APART)
        values, lengths = known.values_of(found.filter(pc.invert(between)))
        # a chunk's values end where those of its last piece do
        last = np.flatnonzero(between.to_numpy(zero_copy_only=False))
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.append(last - np.arange(len(last)), len(lengths))].tolist()
        ids = array("i", values.tobytes())  # unlike lists, its parts cost the garbage collector nothing
        cut = (ids[a:b] for a, b in zip([0, *ends], ends))
        whole = iter(encode([x for x, p in zip(fresh, plain) if not p]))
        return [next(cut if p else whole) for p in plain]

    return work


def piece_encoder(tokenizer: Tokenizer) -> Encode:
    """Encode pieces of PLAIN characters with the vocabulary alone: they need none of the steps that made them."""
    from tokenizers.pre_tokenizers import ByteLevel

    level, model = ByteLevel(add_prefix_space=False, use_regex=False), tokenizer.model
    letters = {ord(c): level.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, 0x100))}
    return lambda pieces: [[x.id for x in model.tokenize(p if p.isascii() else p.translate(letters))] for p in pieces]


def library_table(tokenizer_json: str) -> ChunkTable:
    """Token ids of each distinct chunk as the tokenizers library gives them."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    def encoder(tokenizer: Tokenizer) -> Encode:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [x.ids for first in range(0, len(texts), WORKED_AT_ONCE) for x in
                              tokenizer.encode_batch_fast(texts[first:first + WORKED_AT_ONCE], add_special_tokens=False)]

    work = encoder(Tokenizer.from_str(tokenizer_json))
    lead = work([" a"]) != work(["a"])
    file = json.loads(tokenizer_json)
    expression = splitting_expression(file)
    if expression:
        work = by_pieces(expression, [x["content"] for x in file["added_tokens"]], piece_encoder(Tokenizer.from_str(tokenizer_json)), work)
    return ChunkTable(work, lead)
