"""Token ids of texts with a merge-type piece vocabulary, without running the merges, and back.

Merging neighbours by score, best first, splits a text in one way only. A split into
pieces is that one exactly if merging each two neighbours' letters anew gives the
same two pieces. So a text is read from the left: the longest piece that goes with
the one before is taken, and where none does, the reader steps back and marks the
place, which no split can reach.

Pieces hold the space mark only in front, so a text falls apart into short chunks.
Chunks repeat: each is split once per process.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from changeloom.llm.text import slices

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"

_coders: dict[int, "PieceCoder"] = {}

# Each byte that is no part of a letter becomes one replacement letter.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class _Known(dict):
    """What ``compute`` gives for a key, kept; starts afresh beyond ``size`` keys."""

    def __init__(self, compute: Callable, size: int):
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        self[key] = value = self.compute(key)
        return value


class PieceCoder:
    """Encodes and decodes with one vocabulary; its normal form must be the text itself with marked spaces."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        if library.normalize(" a  b\nﬁ ") != f"{SPACE * 2}a{SPACE * 2}b\nﬁ{SPACE}":
            raise ValueError("the vocabulary changes texts before it splits them")
        ids = range(library.vocab_size())
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.scores = {library.id_to_piece(i): library.get_score(i) for i in plain}
        self.end = array("i", [library.eos_id()]).tobytes()
        self.marked = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.bytes = [int(library.id_to_piece(i)[1:-1], 16) if library.is_byte(i) else None for i in ids]
        first_byte = {b: i for i, b in enumerate(self.bytes) if b is not None}
        self.byte_ids = [first_byte[b] for b in range(256)]
        self.spelled = [bytes([self.bytes[i]]) if self.bytes[i] is not None else b"" if library.is_control(i)
                        else " ⁇ ".encode() if library.is_unknown(i)
                        else library.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.fitting = _Known(self._fit, 300_000)
        self.known = _Known(self._encode_chunk, 400_000)

    @cached_property
    def matches(self) -> ahocorasick.Automaton:
        """Finds all pieces in a chunk, with their size less one and a bit for their size."""
        found = ahocorasick.Automaton()
        for piece in {*self.ids, *(c for piece in self.ids for c in piece)}:
            found.add_word(piece, (len(piece) - 1, 1 << len(piece)))
        found.make_automaton()
        return found

    @cached_property
    def chunks(self) -> Callable[[str], list[str]]:
        """Cuts a text where no piece reaches across: before spaces, after letters, around all that never joins."""
        pairs = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        if any(b == SPACE != a for a, b in pairs):
            raise ValueError("the vocabulary has pieces that hold a space after a letter")
        joined = {c for pair in pairs for c in pair}
        signs = {c for c in joined if not c.isalpha()} - {SPACE}
        while late := {b for a, b in pairs if b in signs and a != SPACE and a not in signs}:
            signs -= late
        sign, letter = ("".join(map(re.escape, sorted(s))) or "\ud800" for s in (signs, joined - signs - {SPACE}))
        return re.compile(f"{SPACE}*[{sign}]*[{letter}]+|{SPACE}*[{sign}]+|{SPACE}+|.", re.DOTALL).findall

    def merged(self, letters: str) -> list[str]:
        """Merge neighbours, best score first, then leftmost, until no piece fits."""
        parts, score, none = list(letters), self.scores.get, float("-inf")
        joint = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while joint and (best := max(joint)) > none:
            i = joint.index(best)
            parts[i] += parts.pop(i + 1)
            del joint[i]
            if i:
                joint[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(joint):
                joint[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def _fit(self, pair: tuple[str, str]) -> bool:
        return self.merged(pair[0] + pair[1]) == [p for p in pair if p]

    def split(self, chunk: str) -> list[str]:
        """The pieces of a chunk."""
        untried = [0] * len(chunk)  # a bit for each size of a piece that starts here
        for last, (back, size) in self.matches.iter(chunk):
            untried[last - back] |= size
        failed = bytearray(len(chunk) + 1)
        pieces, at, fitting = [""], 0, self.fitting
        while at < len(chunk):
            while sizes := untried[at]:
                size = sizes.bit_length() - 1
                untried[at] ^= 1 << size
                piece = chunk[at:at + size]
                if not failed[at + size] and fitting[pieces[-1], piece]:
                    pieces.append(piece)
                    at += size
                    break
            else:
                failed[at] = 1
                at -= len(pieces.pop())
        return pieces[1:]

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = array("i")
        for piece in self.split(chunk) if len(chunk) > 1 else [chunk]:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode())
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text, with the end id."""
        chunks = self.chunks(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self.known.__getitem__, chunks)) + self.end, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of any ids; the space in front of the first piece goes."""
        ids = ids.tolist()
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "each_byte")
        first = next((i for i in ids if self.spelled[i]), None)
        return text[1:] if first in self.marked else text


def vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file's content; by default that of the file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def coder(model: bytes) -> PieceCoder:
    """This process's coder for a vocabulary file's content."""
    if hash(model) not in _coders:
        _coders[hash(model)] = PieceCoder(model)
    return _coders[hash(model)]


def encode_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", model: bytes | None = None) -> DataFrame:
    """One row per document: id and ids, an array that ends with the end id.

    Null texts count as empty and have the end id alone. Rows that repeat an id
    are encoded one by one; other columns are ignored.
    """
    model = model or vocabulary()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = coder(model).encode
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                found = [encode(t) for t in texts.to_pylist()]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = np.concatenate(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:at + len(texts)], pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                    names=[id, "ids"])
                at += len(texts)

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id), F.col(text)).mapInArrow(work, f"`{id}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, ids: str = "ids", model: bytes | None = None) -> DataFrame:
    """The rows with a column ``decoded`` added: the text of their ids; null ids give an empty text."""
    model = model or vocabulary()

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        decode = coder(model).decode
        flat, ends = np.asarray(lists.flatten()), np.cumsum([0, *(n or 0 for n in pc.list_value_length(lists).to_pylist())])
        return pa.array([decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return encoded.withColumn("decoded", decoded(F.col(ids)))
