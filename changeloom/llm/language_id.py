"""Language of a text by interpolated Kneser-Ney character models.

Each language has a model of the letters in its words: the chance of a letter
after the three before it, smoothed with shorter contexts. The language with
the lowest cross-entropy a letter wins. How far a text may stray from what a
language's own training text shows is calibrated from that text.

Letter sequences are 64-bit numbers in sorted arrays. A model holds every
sequence of its language's texts, however rare, and is kept in memory whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.text import slices
from changeloom.llm.word_table import WordTable, words_of

ORDER = 4
DISCOUNT = 0.75
#: Standard deviations of a text's mean cross-entropy beyond which it counts as no known language.
STRAY = 12.0
#: Spread that a language has even if all its letters are as likely, as in a training text of one letter.
LEAST_SPREAD = 0.1
UNKNOWN = "und"

_CHAR = np.uint64(16)


def sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each letter with the ORDER - 1 before it, word ends included; and the number of their word.

    A word's first letters follow zeros. A code holds ORDER units of UTF-16, in which
    letters beyond the first 65,536 characters take two.
    """
    gap = "\0" * (ORDER - 1)
    letters = np.frombuffer((gap + gap.join(words) + "\0").encode("utf-16-le", "surrogatepass"), np.uint16)
    codes = np.zeros(len(letters) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        codes = (codes << _CHAR) | letters[i:len(letters) - ORDER + 1 + i]
    here, before = letters[ORDER - 1:], letters[ORDER - 2:-1]
    word = np.cumsum((here != 0) & (before == 0)) - 1
    real = (here != 0) | (before != 0)
    return codes[real], word[real]


def _letters(word: str) -> str:
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def count_sequences(docs: DataFrame) -> DataFrame:
    """Letter sequences of labelled texts: lang, code, n. ``docs`` has lang and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)):
                for texts in slices(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                    counts = words_of(texts)[1].value_counts()
                    words = [_letters(w) for w in counts.field(0).to_pylist()]
                    times = np.asarray(counts.field(1))
                    filled = np.array([bool(w) for w in words], bool)
                    if not filled.any():
                        continue
                    codes, word = sequences([w for w in words if w])
                    held = found.setdefault(lang.as_py(), [])
                    held.append((codes, times[filled][word]))
                    if len(held) > 8:
                        found[lang.as_py()] = [merged(held)]
        for lang, held in found.items():
            codes, times = merged(held)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes.view(np.int64)),
                                              pa.array(times)], names=["lang", "code", "n"])

    def merged(held: list) -> tuple[np.ndarray, np.ndarray]:
        codes, at = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
        return codes, np.bincount(at, np.concatenate([h[1] for h in held])).astype(np.int64)

    return (docs.select(F.col("lang").cast("string"), F.col("text")).where("lang IS NOT NULL AND text IS NOT NULL")
            .mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")))


@dataclass
class LetterModel:
    """Log-probabilities of one language: sorted codes and their values for each length, and context weights."""

    codes: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    mean: float = 0.0
    spread: float = 1.0

    @classmethod
    def fit(cls, codes: np.ndarray, n: np.ndarray) -> "LetterModel":
        """Interpolated Kneser-Ney: shorter sequences count the distinct letters before them, not occurrences."""
        model = cls([], [], [], [])
        levels = [(codes, n)]
        for length in range(ORDER - 1, 0, -1):
            suffix = levels[0][0] & np.uint64((1 << 16 * length) - 1)
            levels.insert(0, np.unique(suffix, return_counts=True))
        below = np.full(1, 1.0 / (len(levels[0][0]) + 1))
        for length, (own, times) in enumerate(levels, 1):
            context, at = np.unique(own >> _CHAR, return_inverse=True)
            total = np.bincount(at, times)
            weight = DISCOUNT * np.bincount(at) / total
            if length > 1:
                shorter = np.searchsorted(levels[length - 2][0], own & np.uint64((1 << 16 * (length - 1)) - 1))
                lower = below[shorter]
            else:
                lower = below[0]
            below = (times - DISCOUNT) / total[at] + weight[at] * lower
            model.codes.append(own)
            model.chances.append(below)
            model.contexts.append(context)
            model.weights.append(weight)
        surprise = -np.log(below)
        model.mean = float(np.average(surprise, weights=n))
        model.spread = max(LEAST_SPREAD, float(np.sqrt(np.average((surprise - model.mean) ** 2, weights=n))))
        return model

    def surprise(self, codes: np.ndarray) -> np.ndarray:
        """-log of the chance of each sequence's last letter after the others."""
        chance = np.full(len(codes), 1.0 / (len(self.codes[0]) + 1))
        for length in range(1, ORDER + 1):
            own = codes & np.uint64((1 << 16 * length) - 1)
            at = np.minimum(np.searchsorted(self.contexts[length - 1], own >> _CHAR), len(self.contexts[length - 1]) - 1)
            weight = np.where(self.contexts[length - 1][at] == own >> _CHAR, self.weights[length - 1][at], 1.0)
            at = np.minimum(np.searchsorted(self.codes[length - 1], own), len(self.codes[length - 1]) - 1)
            chance = np.where(self.codes[length - 1][at] == own, self.chances[length - 1][at], weight * chance)
        return -np.log(chance)


def fit_languages(docs: DataFrame) -> dict[str, LetterModel]:
    """A model for each language of a labelled table (lang, text), learned from all its rows."""
    counts = count_sequences(docs).toArrow()
    models = {}
    for lang in sorted(pc.unique(counts["lang"]).to_pylist()):
        own = counts.filter(pc.equal(counts["lang"], lang))
        codes = own["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        models[lang] = LetterModel.fit(codes[order], own["n"].to_numpy()[order])
    return models


def predict(docs: DataFrame, models: dict[str, LetterModel], id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, lang_pred, score, cross_entropy (per letter) and known.

    ``score`` is the chosen language's share when each language weighs the
    exponential of minus its cross-entropy over its calibrated spread. ``known``
    is false where even the best language explains the text far worse than its
    own training text. Null texts and texts without a letter give ``und`` and 0,
    as everything does without models. Repeated ids are judged row by row.
    """
    names = sorted(models)
    tables: list[WordTable] = []

    def weigh(words: list[str]) -> np.ndarray:
        """Summed surprise of each word under every language, and its number of letters and end."""
        plain = [_letters(w) for w in words]
        out = np.zeros((len(words), len(names) + 1))
        filled = np.flatnonzero([bool(w) for w in plain])
        if len(filled):
            codes, word = sequences([plain[i] for i in filled])
            distinct, at = np.unique(codes, return_inverse=True)
            for i, name in enumerate(names):
                out[filled, i] = np.bincount(word, models[name].surprise(distinct)[at])
            out[filled, -1] = np.bincount(word)
        return out

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not tables:
            tables.append(WordTable(weigh, "d"))
        for batch in batches:
            sums = []
            for texts in slices(batch.column(1)):
                bounds, words = words_of(texts)
                each = tables[0].values_of(tables[0].look_up(words))[0].reshape(-1, len(names) + 1)
                text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
                sums.append(np.stack([np.bincount(text_of, column, minlength=len(texts)) for column in each.T], 1))
            found = np.concatenate(sums) if sums else np.zeros((0, len(names) + 1))
            letters = found[:, -1]
            judged = (letters > 0) & bool(names)
            entropy = found[:, :-1] / np.maximum(letters, 1)[:, None]
            if names:
                best = entropy.argmin(1)
                lowest = entropy[np.arange(len(best)), best]
                spread = np.array([models[n].spread for n in names]) / np.sqrt(np.maximum(letters, 1))[:, None]
                score = 1 / np.exp(np.maximum(-(entropy - lowest[:, None]) / spread, -700)).sum(1)
                mean = np.array([models[n].mean for n in names])
                known = judged & (lowest - mean[best] <= STRAY * spread[np.arange(len(best)), best])
            else:
                best, lowest, score, known = (np.zeros(len(found)) for _ in range(4))
            lang = [names[b] if j else UNKNOWN for b, j in zip(best.astype(int), judged)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(np.where(judged, score, 0.0)),
                 pa.array(np.where(judged, lowest, 0.0)), pa.array(known.astype(bool))],
                names=[id, "lang_pred", "score", "cross_entropy", "known"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, text).mapInArrow(
        judge, f"`{id}` {kind}, lang_pred string, score double, cross_entropy double, known boolean")
