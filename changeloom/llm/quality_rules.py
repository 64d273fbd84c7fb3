"""Quality rules as a ledger: measure and judge every text once, decide by policy later.

Each text gets its measurements and one bit for every rule that it fails. A
policy is a set of rules; changing it, or asking what one rule alone removes,
needs the stored bits only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.llm.text import _GAP, free_name, hashed_words, mix, runs, slices, text_bytes, texts_of

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A"):ord("Z") + 1] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words", "n_unspaced")

#: Rules in bit order; new ones go at the end. A text fails where the condition on its measures holds.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars - n_unspaced > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}

#: Policies by version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


#: First and last of the UTF-8 beginnings (two bytes) of letters in scripts that put no spaces between words:
#: Thai and Lao, Burmese, Khmer, Chinese and Japanese, rarer Chinese characters.
UNSPACED = ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE9BF), (0xF0A0, 0xF0B3))


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Whether a letter of those scripts begins at each byte."""
    two = data.astype(np.uint16) << 8
    two[:-1] |= data[1:]
    return np.any([(two >= a) & (two <= b) for a, b in UNSPACED], axis=0)


def _measure(texts: pa.Array) -> np.ndarray:
    data, bytes_at = text_bytes(texts)
    hashes, bounds = hashed_words(texts)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bytes_at])
    lines = pc.split_pattern(texts, "\n")
    line_text = texts_of(np.asarray(lines.offsets) - lines.offsets[0].as_py())
    lines = lines.flatten()
    filled = np.asarray(pc.not_equal(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0))
    same = np.asarray(lines.dictionary_encode().indices)
    line_text, same = line_text[filled], same[filled]
    n_lines = np.bincount(line_text, minlength=len(texts))
    distinct = np.unique(line_text * (len(lines) + 1) + same) // (len(lines) + 1)
    n_dup_lines = n_lines - np.bincount(distinct, minlength=len(texts))
    words = np.diff(bounds)
    of = texts_of(bounds)
    windows = runs(hashes, 5)
    inside = of[:len(windows)] == of[4:] if len(windows) else np.zeros(0, bool)
    starts = np.flatnonzero(inside)
    keys = mix(windows[starts], of[starts].astype(np.uint64))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(starts), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, starts[again], 1)
    np.add.at(cover, starts[again] + 5, -1)
    n_repeat = np.bincount(of[np.cumsum(cover[:-1]) > 0], minlength=len(texts))
    return np.stack([words, per_text(~_GAP[data] & ((data & 0xC0) != 0x80)), per_text(_SYMBOL[data]),
                     per_text(_CAPITAL[data]),
                     n_lines, n_dup_lines, n_repeat, per_text(_unspaced(data))]).astype(np.int64)


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    """What the rules look at, for each text; all 0 for null."""
    found = [_measure(part) for part in slices(texts)]
    columns = np.concatenate(found, axis=1) if found else np.zeros((len(MEASURES), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))


def policy_bits(rules: tuple[str, ...]) -> int:
    """The bits of a set of rules."""
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def add_ledger(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """The documents with a struct column added that holds all measures and ``failed``; and its name.

    Null and empty texts have measures of 0 and fail ``few_words``.
    """
    name, found = free_name(docs, "ledger"), free_name(docs, "measured")
    measured = docs.withColumn(found, measures(F.col(text)))
    columns = {m: F.col(f"{found}.{m}") for m in MEASURES}
    failed = F.lit(0).cast("long")
    for i, rule in enumerate(RULES.values()):
        for m in MEASURES:
            rule = " ".join(f"`{found}`.{m}" if word == m else word for word in rule.split(" "))
        failed = failed + F.when(F.expr(rule), 1 << i).otherwise(0)
    entry = F.struct(*[c.alias(m) for m, c in columns.items()], failed.alias("failed"))
    return measured.withColumn(name, entry).drop(found), name


def passes(failed: Column, policy: str = "v1") -> Column:
    """Whether a text with these failure bits stays under a policy."""
    return failed.bitwiseAND(F.lit(policy_bits(POLICIES[policy]))) == 0


def keep_good(docs: DataFrame, text: str = "text", policy: str = "v1") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    judged, name = add_ledger(docs, text)
    return judged.where(passes(F.col(f"{name}.failed"), policy)).select(*[F.col(f"`{c}`") for c in docs.columns])


def ablation(failed: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy removes: rule, n_failed, and n_alone (kept if the rule went).

    ``failed`` has the column of that name. Bits are counted by pattern first, of
    which there are few, whatever the number of texts.
    """
    patterns = failed.select(F.col("failed").bitwiseAND(F.lit(policy_bits(POLICIES[policy]))).alias("bits"))
    patterns = patterns.groupBy("bits").agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, name in enumerate(RULES) if name in POLICIES[policy]])
    each = patterns.select("bits", "n", F.explode(rules).alias("r"))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_alone"))
