"""Packing token sequences for training with balanced attention cost.

A piece of n tokens costs ``linear * n + quadratic * n * n``. Within each batch of
documents, the longest go first, each to the cheapest sequence that has room.
Where none has room for the whole, the piece is cut to fill the roomiest one.
There are only as many sequences as the tokens need, so padding stays below one
sequence a batch. A batch is a few million tokens of one task: nothing is
shuffled, and no group grows with the data.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.text import slices
from changeloom.llm.tokens import encoder, vocabulary_path

CAPACITY = 2048
LINEAR, QUADRATIC = 1.0, 1.0 / 2048

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def pack(sizes: np.ndarray, capacity: int = CAPACITY, linear: float = LINEAR,
         quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Cut and place documents of the given sizes: (document, start, length, sequence, offset)."""
    n = -(-int(sizes.sum()) // capacity)
    cost, used = np.zeros(n), np.zeros(n, np.int64)
    placed = []

    def put(doc: int, start: int, length: int, to: int) -> None:
        placed.append((doc, start, length, to, int(used[to])))
        used[to] += length
        cost[to] += linear * length + quadratic * length * length

    full = sizes // capacity
    at = 0
    for doc in np.flatnonzero(full):
        for i in range(full[doc]):
            put(int(doc), i * capacity, capacity, at)
            at += 1
    rest = sizes % capacity
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(full[doc] * capacity), int(rest[doc])
        while left:
            room = capacity - used[at:]
            fits = room >= left
            to = int(np.where(fits, cost[at:], np.inf).argmin()) if fits.any() else int(room.argmax())
            length = min(left, int(room[to]))
            put(int(doc), start, length, at + to)
            start, left = start + length, left - length
    return placed


def by_place(doc: np.ndarray, length: np.ndarray, sequence: np.ndarray) -> np.ndarray:
    """Sequence numbers given anew, by the mean place of the documents that a sequence's tokens come from."""
    size = np.bincount(sequence, length)
    order = np.argsort(np.bincount(sequence, length * doc) / np.maximum(size, 1), kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return number[sequence]


def pack_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                   capacity: int = CAPACITY, with_ids: bool = True, batch_bytes: int = 8 << 20,
                   in_order: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts, its length and ids, and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit ids, null without ``with_ids``.
    Null and empty texts have the end id alone. Rows that repeat an id are
    packed as documents of their own; ids may be null. An empty table gives
    none. ``batch_bytes`` of text are packed together. With ``in_order``,
    sequence ids follow the order of ``docs``.
    """
    with open(vocabulary or vocabulary_path(), "rb") as file:
        content = file.read()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Ids of about ``batch_bytes`` of text at a time."""
        encode, held, size = encoder(content).encode, [], 0
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                held.append((batch.column(0)[at:at + len(texts)], *encode(texts)))
                at += len(texts)
                size += texts.nbytes
                if size >= batch_bytes:
                    yield join(held)
                    held, size = [], 0
        if held:
            yield join(held)

    def join(held: list) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        lengths = np.concatenate([np.diff(bounds) for _, _, bounds in held])
        return pa.concat_arrays([h[0] for h in held]), np.concatenate([h[1] for h in held]), lengths

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for doc_ids, ids, lengths in chunks(batches):
            placed = np.array(pack(lengths, capacity), np.int64).reshape(-1, 5)
            doc, start, length, sequence, offset = placed.T
            if in_order:
                sequence = by_place(doc, length, sequence)
            begin = (np.cumsum(lengths) - lengths)[doc] + start
            data = memoryview(ids.astype("<u4")).cast("B")
            pieces = [data[4 * a:4 * b] for a, b in zip(begin, begin + length)]
            columns = [doc_ids.take(pa.array(doc)), start, length, [zlib.crc32(p) for p in pieces], lengths[doc],
                       sequence + first, offset]
            columns = [pa.array(c, pa.int64()) for c in columns]
            columns.append(pa.array([bytes(p) for p in pieces] if with_ids else [None] * len(pieces), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECES.split(", ")])
            first += -(-int(lengths.sum()) // capacity)

    return docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(tasks, PIECES)
