"""Per-process tables of what is computed from a word alone, such as its token ids."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordTable:
    """Numbers each distinct word from 1 on and keeps what ``compute`` gives for it.

    ``compute`` takes a list of words and yields numbers for each, of ``kind``
    (an array type code). Entry 0 holds ``zero``. The table starts afresh beyond
    ``size`` words, which bounds memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Sequence]], kind: str, zero: Sequence = (),
                 size: int = 600_000):
        self.compute, self.kind, self.zero, self.size = compute, kind, zero, size
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.values = array(self.kind, self.zero)
        self.ends = array("q", [0, len(self.zero)])

    def look_up(self, words: pa.Array) -> np.ndarray:
        """The number of each word of a string array, good until the next call."""
        if not len(words):
            return np.zeros(0, np.int64)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > self.size:
            self._clear()
        numbers = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            words = [distinct[i] for i in new]
            first = len(self.ends) - 1
            for found in self.compute(words):
                self.values.extend(found)
                self.ends.append(len(self.values))
            numbers[new] = np.arange(first, first + len(new))
            self.known.update(zip(words, range(first, first + len(new))))
        return numbers[np.asarray(coded.indices)]

    def values_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of entries one after the other, and each entry's bounds in them."""
        ends = np.frombuffer(self.ends, np.int64)
        begin = ends[numbers]
        sizes = ends[numbers + 1] - begin
        to = np.cumsum(sizes)
        at = np.arange(to[-1] if len(to) else 0) + np.repeat(begin - (to - sizes), sizes)
        return np.frombuffer(self.values, self.kind)[at], np.concatenate([np.zeros(1, np.int64), to])


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Bounds of each text's words, and all words, of a string array without nulls."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    flat, bounds = lists.flatten(), np.asarray(lists.offsets) - lists.offsets[0].as_py()
    empty = np.asarray(pc.equal(pc.binary_length(flat), 0)) if len(flat) else np.zeros(0, bool)
    if empty.any():  # a text without words gives one empty word
        bounds = bounds - np.concatenate([[0], np.cumsum(empty)])[bounds]
        flat = flat.filter(pa.array(~empty))
    return bounds, flat
