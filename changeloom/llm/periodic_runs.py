"""Runs of words that repeat with a fixed period, found in a grammar made by recompression.

The words of many texts form one sequence, with a mark of its own between texts.
Two steps take turns to shorten it: each block of equal symbols gets a name, then
each pair of neighbours from two opposite halves of the alphabet. Equal names stand
for equal words, so how far the words from two places on agree is read off the
levels: up while names agree, down where they stop.

A run of period p holds a multiple of p together with the place p words later.
Only these places are looked at, n/1 + n/2 + n/3 + ... of them, and each is
extended both ways by such comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.text import SLICE_BYTES, mix, slices
from changeloom.llm.word_table import words_of

#: Words that a run has at least.
SHORTEST = 12
#: Places that are compared at once.
PLACES = 1 << 18

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


@dataclass
class Level:
    """A sequence of names, and where each name of the next level begins in it (its end last)."""

    names: np.ndarray
    first: np.ndarray
    blocks: bool

    def __post_init__(self):
        self.up = np.full(len(self.names) + 1, -1)
        self.up[self.first] = np.arange(len(self.first))
        #: How many equal names follow from each place on, where the next level joins blocks.
        self.left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.names)) if self.blocks else None

    def agreeing(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How far two places with the same name can move on together."""
        return np.minimum(self.left[x], self.left[y]) if self.blocks else np.ones(len(x), np.int64)

    def mirrored(self) -> "Level":
        return Level(self.names[::-1], len(self.names) - self.first[::-1], self.blocks)


def _named(a: np.ndarray, b: np.ndarray, free: int) -> tuple[np.ndarray, int]:
    """A new name for each distinct pair of numbers, and the next free name."""
    distinct, names = np.unique(a * (int(b.max()) + 1) + b, return_inverse=True)
    return names + free, free + len(distinct)


def recompress(names: np.ndarray) -> list[Level]:
    """All levels above a sequence, up to one in which no name occurs twice."""
    levels, free, turn = [], int(names.max()) + 1, 0
    while len(np.unique(names)) < len(names):
        starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        if len(starts) < len(names):
            first = np.append(starts, len(names))
            size = np.diff(first)
            levels.append(Level(names, first, True))
            names = names[starts]
            names[size > 1], free = _named(names[size > 1], size[size > 1], free)
        turn += 1
        right = (mix(names.astype(np.uint64), np.uint64(turn)) & np.uint64(1)).astype(bool)
        second = np.concatenate([[False], right[1:] & ~right[:-1]])
        if second.any():
            at = np.flatnonzero(second)
            levels.append(Level(names, np.append(np.flatnonzero(~second), len(names)), False))
            pairs, free = _named(names[at - 1], names[at], free)
            names = names.copy()
            names[at - 1] = pairs
            names = names[~second]
    return levels


def agreement(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols from ``i`` and ``j`` on are the same, for arrays of different places.

    The sequence ends in a symbol that occurs nowhere else.
    """
    x, y = i.copy(), j.copy()
    top = np.full(len(i), len(levels))
    going = np.arange(len(i))
    for height, level in enumerate(levels):
        a, b = x[going], y[going]
        same = level.names[a] == level.names[b]
        top[going[~same]] = height
        going, a, b = going[same], a[same], b[same]
        inside = (level.up[a] < 0) | (level.up[b] < 0)
        step = level.agreeing(a, b) * inside
        a, b = a + step, b + step
        above = (level.up[a] >= 0) & (level.up[b] >= 0)
        x[going], y[going] = np.where(above, level.up[a], a), np.where(above, level.up[b], b)
        top[going[~above]] = height
        going = going[above]
    for height in range(len(levels) - 1, -1, -1):
        level, down = levels[height], np.flatnonzero(top > height)
        a, b = level.first[x[down]], level.first[y[down]]
        step = level.agreeing(a, b) * (level.names[a] == level.names[b])
        x[down], y[down] = a + step, b + step
    return x - i


def _grid(sizes: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period): all multiples of each period up to half a text's size, counted from the text's begin."""
    text = np.repeat(np.arange(len(sizes)), sizes // 2)
    period = np.arange(len(text)) - np.repeat(np.cumsum(sizes // 2) - sizes // 2, sizes // 2) + 1
    n = (sizes[text] - 1) // period
    ends = np.cumsum(n)
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PLACES, "right")))
        own = np.repeat(np.arange(at, to), n[at:to])
        nth = np.arange(len(own)) - np.repeat(ends[at:to] - n[at:to] - (ends[at] - n[at]), n[at:to])
        yield begins[text[own]] + nth * period[own], period[own]
        at = to


def _equal_places(whole: np.ndarray, sizes: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of the grid that hold the same word one period later, many at once."""
    held, n = [], 0
    for place, period in _grid(sizes, begins):
        same = whole[place] == whole[place + period]
        held.append((place[same], period[same]))
        n += len(held[-1][0])
        if n >= PLACES:
            yield tuple(map(np.concatenate, zip(*held)))
            held, n = [], 0
    if n:
        yield tuple(map(np.concatenate, zip(*held)))


def runs_of(words: np.ndarray, bounds: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs in texts given as word numbers: rows of (text, start, length, period), sorted by text, start and period."""
    sizes, n = np.diff(bounds), len(bounds) - 1
    whole = np.zeros(len(words) + n + 1, np.int64)
    begins = bounds[:-1] + np.arange(n) + 1
    marks = np.append(begins - 1, len(whole) - 1)
    own = np.ones(len(whole), bool)
    own[marks] = False
    whole[own] = words
    whole[marks] = np.arange(len(marks)) + (int(words.max()) + 1 if len(words) else 0)
    large = np.flatnonzero(sizes >= max(shortest, 2))
    found, levels = [np.zeros((0, 3), np.int64)], None
    for place, period in _equal_places(whole, sizes[large], begins[large]):
        if levels is None:
            levels = recompress(whole)
            mirrored = [level.mirrored() for level in levels]
        end = place + period + agreement(levels, place, place + period)
        start = place - agreement(mirrored, len(whole) - place, len(whole) - place - period)
        long = end - start >= np.maximum(shortest, 2 * period)
        found.append(np.unique(np.stack([start, end, period], 1)[long], axis=0))
    start, end, period = np.unique(np.concatenate(found), axis=0).T
    least = np.ones(len(start), bool)  # multiples of a period give the same stretch
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[least], end[least], period[least]
    text = np.searchsorted(marks, start) - 1
    order = np.lexsort((period, start))
    return np.stack([text, start - begins[text], end - start, period], 1)[order] if len(start) else np.zeros((0, 4), np.int64)


def collapse_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """One row per document: id, runs (start, length, period) and the text without what the runs repeat.

    A run is a stretch of at least ``shortest`` words, and two periods, in which
    words one period apart are the same and which no neighbouring word extends.
    Its period is the least that fits; words count from 0. Of each run the first
    period stays, and kept words are joined by one space. Null and empty texts
    have no runs and become empty. Rows that repeat an id are handled one by
    one; other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1), SLICE_BYTES // 2):
                bounds, words = words_of(texts)
                found = runs_of(np.asarray(words.dictionary_encode().indices).astype(np.int64), bounds, shortest)
                of, start, length, period = found.T
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, bounds[of] + start + period, 1)
                np.add.at(change, bounds[of] + start + length, -1)
                kept = np.cumsum(change[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(kept)])[bounds]
                kept_words = words.filter(pa.array(kept)).cast(pa.string())
                collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), kept_words), " ")
                runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)],
                                                  names=["start", "length", "period"])
                ends = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:at + len(texts)], pa.ListArray.from_arrays(pa.array(ends), runs),
                     collapsed], names=[id, "runs", "collapsed"])
                at += len(texts)

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id), F.col(text)).mapInArrow(work, f"`{id}` {kind}, runs {RUNS}, collapsed string")
