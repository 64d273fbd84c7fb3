"""Removal of passages that occur earlier in the corpus, by sorted fingerprints of word windows.

A repeated passage of WINDOW words or more is a run of windows that also start
earlier. Windows are compared by a 96-bit fingerprint of their words.

1. Anchors. Of all 8-word sequences in a window, the one with the least hash is
   its anchor. Equal windows have equal anchors, so only windows around an anchor
   that occurs twice can repeat; the others are left out.
2. Prefix groups. The remaining windows are split by their first words. The
   prefix is as long as it must be for a group to fit in memory: a window that
   starts with common words gets a longer one.
3. First places. A group sorts its fingerprints and finds the document in which each
   window comes first. Blocks learn for each of their windows whether that is
   theirs, and remove all other occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm import blocks as b
from changeloom.llm.text import hashed_words, mix, runs, slices

WINDOW = 20
ANCHOR = 8
#: Cells of the table of word frequencies that sets prefix lengths.
CELLS = 1024
#: Windows in a prefix group, about.
GROUP = 1 << 19
LONGEST_PREFIX = 6
_LAST = np.iinfo(np.int64).max


def _least(x: np.ndarray, n: int, of=np.minimum) -> np.ndarray:
    """Least of each ``n`` consecutive values."""
    size = 1
    while size * 2 <= n:
        x, size = of(x[:-size], x[size:]), size * 2
    return of(x[:len(x) - (n - size)], x[n - size:]) if n > size else x


def _anchors(hashes: np.ndarray, whole: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """8-word hashes, and whether each is the anchor of a window that lies in one document."""
    grams = runs(hashes, ANCHOR)
    span = window - ANCHOR + 1
    least = np.where(whole, _least(grams, span), np.uint64(0))
    around = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    return grams, _least(around, span, np.maximum) == grams


def _block_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all documents of a block, and each document's bounds in them."""
    hashes, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    n = 0
    for texts in slices(table["text"]):
        own, at = hashed_words(texts)
        hashes.append(own)
        bounds.append(at[1:] + n)
        n += len(own)
    return np.concatenate(hashes), np.concatenate(bounds)


def _whole(bounds: np.ndarray, window: int) -> np.ndarray:
    """Whether the window from each word on lies in one document."""
    end = np.repeat(bounds[1:], np.diff(bounds))
    return (np.arange(len(end)) + window <= end)[:max(0, len(end) - window + 1)]


def word_shares(docs: DataFrame, text: str) -> np.ndarray:
    """How many of all words fall into each hash cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                cells += np.bincount((hashed_words(texts)[0] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CELLS, dtype=np.int32)), pa.array(cells)], names=["cell", "n"])

    counts = np.zeros(CELLS)
    for cell, n in docs.select(text).mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    return counts


def _groups(hashes: np.ndarray, starts: np.ndarray, shares: np.ndarray, parts: int) -> np.ndarray:
    """The prefix group of each window: a hash of the shortest prefix that is expected to fit."""
    cells = (hashes % np.uint64(CELLS)).astype(np.int64)
    expected, prefix = shares[cells[starts]], hashes[starts]
    for i in range(1, LONGEST_PREFIX):
        common = expected * parts > 1
        if not common.any():
            break
        at = starts[common] + i
        expected[common] *= shares[cells[at]]
        prefix[common] = mix(prefix[common], hashes[at])
    return (mix(prefix, np.uint64(7)) % np.uint64(parts)).astype(np.int64)


class _Distinct:
    """The distinct windows of a block that may repeat, in an order that every visit repeats."""

    def __init__(self, table: pa.Table, totals: dict[int, bytes], shares: np.ndarray, parts: int, window: int):
        hashes, self.bounds = _block_words(table)
        whole = _whole(self.bounds, window)
        self.starts = np.zeros(0, np.int64)
        if whole.any():
            grams, anchor = _anchors(hashes, whole, window)
            keys = b.shorten(grams[anchor])
            again = np.zeros(len(grams) + 1, np.int64)
            again[1:][anchor] = (b.received(totals) > 1)[np.unique(keys, return_inverse=True)[1]]
            again = np.cumsum(again)
            span = window - ANCHOR + 1
            self.starts = np.flatnonzero(whole & (again[span:] > again[:-span]))
        high = runs(hashes, window)[self.starts]
        low = mix(runs(hashes ^ np.uint64(0x5851F42D4C957F2D), window)[self.starts], np.uint64(1)) >> np.uint64(32)
        group = _groups(hashes, self.starts, shares, parts) if len(self.starts) else self.starts
        order = np.lexsort((self.starts, low, high, group))
        high, low, group = high[order], low[order], group[order]
        new = np.ones(len(order), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1]) | (group[1:] != group[:-1])
        self.order, self.new = order, new
        self.high, self.low, self.group = high[new], low[new], group[new]
        self.first = self.starts[order][new]


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW,
                   with_text: bool = True) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, and the text that is left.

    Removed is each word inside a window of ``window`` (at least 8) words that
    also starts earlier: in a document with a smaller id, or earlier in the same
    one. All windows are judged on the input. Kept words are joined by one space;
    null texts have none. Rows that repeat an id follow one another by text;
    rows without an id come last. An empty table gives none.
    """
    if window < ANCHOR:
        raise ValueError(f"windows need at least {ANCHOR} words")
    blocks, n = b.in_blocks(docs, id, text)
    shares = word_shares(docs, text)
    words = max(1, int(shares.sum()))
    shares = shares / words
    anchor_parts, parts = words // (4 * b.RANGE_HASHES) + 1, words // (4 * GROUP) + 1

    def send_anchors(block: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
        hashes, bounds = _block_words(table)
        whole = _whole(bounds, window)
        if whole.any():
            grams, anchor = _anchors(hashes, whole, window)
            yield b.send(block, *np.unique(b.shorten(grams[anchor]), return_counts=True), anchor_parts)

    def send_windows(block: int, table: pa.Table, totals: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
        found = _Distinct(table, totals, shares, parts, window)
        ids = np.asarray(table["doc_id"].fill_null(_LAST))
        doc = ids[np.searchsorted(found.bounds, found.first, "right") - 1]
        at = np.searchsorted(found.group, np.arange(parts + 1))
        filled = np.flatnonzero(np.diff(at))
        cut = lambda x: pa.array([x[at[p]:at[p + 1]].tobytes() for p in filled], pa.binary())
        if len(filled):
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled.astype(np.int32)), pa.array(np.full(len(filled), block, np.int32)), cut(found.high),
                 cut(found.low.astype(np.uint32)), cut(doc.astype(np.int64))],
                names=["part", "block", "high", "low", "doc"])

    def firsts_of(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        high, low, doc = joined("high", np.uint64), joined("low", np.uint32), joined("doc", np.int64)
        sizes = np.array([len(x) // 8 for x in table["high"].to_pylist()])
        block = np.repeat(np.asarray(table["block"]), sizes)
        order = np.lexsort((block, doc, low, high))
        high, low = high[order], low[order]
        owns = np.zeros(len(order), np.uint8)
        owns[order] = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
        ends = np.cumsum(sizes)
        back = [np.packbits(owns[e - s:e]).tobytes() for s, e in zip(sizes, ends)]
        return pa.table({"part": table["part"], "block": table["block"], "totals": pa.array(back, pa.binary())})

    def cut(block: int, table: pa.Table, back: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
        anchors = {p: t for p, t in back.items() if p >= 0}
        found = _Distinct(table, anchors, shares, parts, window)
        at = np.searchsorted(found.group, np.arange(parts + 1))
        owns = np.zeros(len(found.first), bool)
        for p, bits in back.items():
            if p < 0:
                a, e = at[-1 - p], at[-p]
                owns[a:e] = np.unpackbits(np.frombuffer(bits, np.uint8), count=e - a)
        stays = np.zeros(len(found.order), bool)
        stays[found.order[found.new]] = owns
        cover = np.zeros(found.bounds[-1] + 1, np.int64)
        gone = found.starts[~stays]
        cover[gone] += 1
        cover[gone + window] -= 1
        kept = np.cumsum(cover[:-1]) == 0
        lost = np.diff(np.concatenate([[0], np.cumsum(~kept)])[found.bounds])
        texts, digests = [], []
        for i, value in enumerate(table["text"]):
            own = (value.as_py() or "").encode().split()
            if lost[i]:
                own = compress(own, kept[found.bounds[i]:found.bounds[i + 1]].tolist())
            left = b" ".join(own)
            digests.append(hashlib.sha256(left).hexdigest())
            texts.append(left.decode() if with_text else None)
        yield pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks(), pa.array(np.diff(found.bounds)), pa.array(lost.astype(np.int64)),
             pa.array(digests, pa.string()), pa.array(texts, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    anchors = b.total(b.each_block(blocks, send_anchors, b.SENT_ROWS))
    windows = b.each_block_with(blocks, anchors, n, send_windows,
                                 "part int, block int, high binary, low binary, doc binary")
    firsts = windows.groupBy("part").applyInArrow(firsts_of, b.BACK_ROWS)
    back = anchors.unionByName(firsts.withColumn("part", -1 - F.col("part")))  # told apart by sign
    return b.each_block_with(blocks, back, n, cut,
                             "doc_id long, n_words long, n_removed long, kept_sha256 string, text string")
