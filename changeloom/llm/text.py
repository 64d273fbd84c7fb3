"""Words and word hashes of whole texts: SQL patterns, and numpy forms for Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.word_table import words_of

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Text handled at once inside a task; longer single texts are still taken whole.
SLICE_BYTES = 2 << 20

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (letter case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text array into runs of about ``size`` bytes; null becomes empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = _offsets(texts)[1:]
    at = 0
    while at < len(texts):
        begin = ends[at - 1] if at else _offsets(texts)[0]
        to = max(at + 1, int(np.searchsorted(ends, begin + size, "right")))
        yield texts[at:to]
        at = to


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a large_string array without nulls, and each text's bounds in them."""
    bounds = _offsets(texts)
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit hash of ordered pairs."""
    x = a * _BASE
    x ^= b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def hashed_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash (SipHash) for each word of a slice, and each text's bounds in them. ``lower`` folds A-Z first."""
    bounds, words = words_of(texts)
    if lower:
        words = pc.ascii_lower(words)
    if not len(words):
        return np.zeros(0, np.uint64), bounds
    coded = words.dictionary_encode()
    distinct = hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[np.asarray(coded.indices)], bounds


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words from each position on (len(hashes) - n + 1 of them)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    done, size, out, power = 0, 1, None, hashes
    while True:
        if n & size:
            if out is None:
                out = power
            else:
                k = len(hashes) - done - size + 1
                out = mix(out[:k], power[done:done + k])
            done += size
        if done == n:
            return out
        power = mix(power[:-size], power[size:])
        size *= 2


def texts_of(bounds: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
