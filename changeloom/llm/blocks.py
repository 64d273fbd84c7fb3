"""Documents in blocks that fit one task, and counts of hashes over all blocks.

Finding what repeats in a corpus takes the hashes of all blocks, but hardly any
of them repeats. Each block sends its distinct hashes, packed by hash range; the
task of a range adds them up and sends back one byte for each, in the same order.
A hash that every document holds thus costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a block, and hashes in a range, about.
BLOCK_BYTES = 4 << 20
RANGE_HASHES = 1 << 20
#: Bytes of a hash that are sent.
SENT = 6
MOST = 255

BLOCK = "block"
SENT_ROWS = "part int, block int, hashes binary, counts binary"
BACK_ROWS = "part int, block int, totals binary"


def in_blocks(docs: DataFrame, id: str, text: str) -> tuple[DataFrame, int]:
    """(doc_id, text, block) dealt out by block, and the number of blocks. Rows of one id share a block."""
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    apart = F.when(F.col(id).isNull(), F.xxhash64(F.col(text)))  # rows without an id may be many
    block = F.pmod(F.xxhash64(F.col(id), apart), F.lit(n)).cast("int")
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"), block.alias(BLOCK))
    return rows.repartition(n, BLOCK), n


def each_block(blocks: DataFrame, work: Callable[[int, pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``work`` (block number, its documents in order) on every block."""

    def run(table: pa.Table) -> pa.Table:
        return _table(work(table[BLOCK][0].as_py(), in_order(table)), schema)

    return blocks.groupBy(BLOCK).applyInArrow(run, schema)


def each_block_with(blocks: DataFrame, sent_back: DataFrame, n: int,
                    work: Callable[[int, pa.Table, dict[int, bytes]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``work`` on every block together with what was sent back to it, by part."""

    def run(table: pa.Table, back: pa.Table) -> pa.Table:
        if not len(table):
            return _table(iter(()), schema)
        totals = dict(zip(back["part"].to_pylist(), back["totals"].to_pylist()))
        return _table(work(table[BLOCK][0].as_py(), in_order(table), totals), schema)

    back = sent_back.repartition(n, BLOCK)
    return blocks.groupBy(BLOCK).cogroup(back.groupBy(BLOCK)).applyInArrow(run, schema)


def in_order(table: pa.Table) -> pa.Table:
    """A block's rows by id and text, so that every visit finds the same order. Null ids come last."""
    table = table.select(["doc_id", "text"]).combine_chunks()
    order = np.argsort(np.asarray(table["doc_id"].fill_null(np.iinfo(np.int64).max)), kind="stable")
    ids = np.asarray(table["doc_id"].fill_null(np.iinfo(np.int64).max))[order]
    if (ids[1:] == ids[:-1]).any():
        texts = table["text"].to_pylist()
        keys = np.asarray(table["doc_id"].fill_null(np.iinfo(np.int64).max)).tolist()
        order = np.array(sorted(range(len(keys)), key=lambda i: (keys[i], texts[i] or "")))
    return table.take(pa.array(order))


def _table(batches: Iterator[pa.RecordBatch], schema: str) -> pa.Table:
    batches = list(batches)
    if batches:
        return pa.Table.from_batches(batches)
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.table({name: pa.array([], kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))})


def pack_hashes(hashes: np.ndarray, width: int = SENT) -> bytes:
    """The upper ``width`` bytes of each hash."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_hashes(data: bytes, width: int = SENT) -> np.ndarray:
    """Hashes with their lower bytes 0."""
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.reshape(-1).view(">u8").astype(np.uint64)


def shorten(hashes: np.ndarray) -> np.ndarray:
    """Hashes as they are after packing."""
    return hashes & np.uint64(((1 << 8 * SENT) - 1) << 8 * (8 - SENT))


def ranges(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Bounds of ``parts`` equal hash ranges in sorted hashes."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]]).astype(np.int64)


def send(block: int, hashes: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """Rows for ``total`` from a block's sorted, distinct, shortened hashes and their counts."""
    at = ranges(hashes, parts)
    pairs = [(i, a, b) for i, (a, b) in enumerate(zip(at[:-1], at[1:])) if a < b]
    small = np.minimum(counts, MOST).astype(np.uint8)
    return pa.RecordBatch.from_arrays(
        [pa.array([p[0] for p in pairs], pa.int32()), pa.array([block] * len(pairs), pa.int32()),
         pa.array([pack_hashes(hashes[a:b]) for _, a, b in pairs], pa.binary()),
         pa.array([small[a:b].tobytes() for _, a, b in pairs], pa.binary())],
        names=["part", "block", "hashes", "counts"])


def total(sent: DataFrame) -> DataFrame:
    """For each block, the counts of its hashes over all blocks (MOST at most), in its own order."""

    def add(table: pa.Table) -> pa.Table:
        hashes = [unpack_hashes(h) for h in table["hashes"].to_pylist()]
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8)
        _, at = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.minimum(np.bincount(at, counts), MOST).astype(np.uint8)[at]
        ends = np.cumsum([len(h) for h in hashes])
        back = [totals[e - len(h):e].tobytes() for h, e in zip(hashes, ends)]
        return pa.table({"part": table["part"], "block": table["block"], "totals": pa.array(back, pa.binary())})

    return sent.groupBy("part").applyInArrow(add, BACK_ROWS)


def received(totals: dict[int, bytes]) -> np.ndarray:
    """What was sent back to a block, in the order of its hashes."""
    return np.frombuffer(b"".join(totals[p] for p in sorted(totals)), np.uint8)
