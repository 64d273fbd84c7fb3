"""Mixing sources to target weights, as a curriculum over training time.

Each source has a weight that changes over training. Its integral sets how many
words the mix takes from the source; inverting the source's cumulative demand
gives every document a position in training, and documents are range-sorted by
it. A source whose target exceeds its size is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.functions.scan import blocked_prefix
from changeloom.llm.text import WORD, free_name, word_count

#: Weights given to sources in code point order, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: Weight of each of the three kinds of source in equal phases of training, relative to its mean.
PHASES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
#: Blocks of a source's documents whose running totals are computed apart.
BLOCKS = 4096


def when_demanded(share: Column, phases: tuple[float, ...]) -> Column:
    """Training time (0 to 1) at which a source has given ``share`` of its words."""
    mean, done = sum(phases) / len(phases), 0.0
    pieces = []
    for i, height in enumerate(phases):
        part = height / mean / len(phases)
        pieces.append((done + part, (i + (share - done) / part) / len(phases) if part else F.lit((i + 1) / len(phases))))
        done += part
    at = F.least(pieces[-1][1], F.lit(1.0))
    for end, time in reversed(pieces[:-1]):
        at = F.when(share < end, time).otherwise(at)
    return at


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add kind and target to a table of (source, source_size).

    The targets are ``share`` times all sizes, split by weight. No target
    exceeds ``most`` times its source's size; what that leaves is split
    among the others by weight. Nulls come last in the order of sources.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    kind = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("kind") + 1)
    limit = F.col("source_size") * F.lit(most)
    table = sizes.withColumn("kind", kind).withColumn("weight", weight).withColumn("limit", limit)
    # By rising limit per weight: the level that a source would get if all before it stop at their limits.
    by = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = by.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("level", level)
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), "level"))).over(everyone)["level"]
    return table.select("source", "source_size", "kind",
                        F.least("limit", F.coalesce(open_level * F.col("weight"), "limit")).alias("target"))


def plan_mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
             phases: tuple[tuple[float, ...], ...] = PHASES) -> DataFrame:
    """The documents with a column ``mix`` added: what the mix takes of each, and when.

    ``mix`` holds size, source_size, target, taken (words, repeats counted) and
    passes, an array of (words, position). Every pass but the last of a source takes
    all its documents whole; the last takes them in hashed order until the
    target is met, so one document a source is cut. Rows that repeat an id are
    documents of their own; null sources form one source; documents without
    words take nothing. The same rows give the same mix.
    """
    size, key, place, before = (free_name(docs, n) for n in ("size", "source_key", "place", "before"))
    of = free_name(docs, "of")
    group = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    sized = docs.withColumn(size, word_count(F.col(text))).withColumn(key, group)
    sources = source_targets(sized.groupBy(key).agg(F.first(source).alias("source"), F.sum(size).alias("source_size")),
                             weights, share, most)
    sources = sources.select(F.struct("source_size", "kind", "target").alias(of),
                             F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias(key))
    hashed = F.pmod(F.xxhash64(F.col(id), F.col(size)), F.lit(1 << 52)) + 1
    running = blocked_prefix(sized.withColumn(place, hashed), [key], place, sums={before: size},
                             block=(1 << 52) // BLOCKS)
    joined = running.join(sources, key)
    whole = F.round(f"{of}.target").cast("long")
    full = F.when(F.col(f"{of}.source_size") > 0, F.floor(whole / F.col(f"{of}.source_size"))).otherwise(0)
    rest = whole - full * F.col(f"{of}.source_size")
    last = F.greatest(F.lit(0), F.least(F.col(size), rest - F.col(before)))

    def position(nth: Column) -> Column:
        given = (nth * F.col(f"{of}.source_size") + F.col(before)) / whole
        out = when_demanded(given, phases[-1])
        for i, shape in enumerate(phases[:-1]):
            out = F.when(F.col(f"{of}.kind") % len(phases) == i, when_demanded(given, shape)).otherwise(out)
        return out

    every = F.transform(F.sequence(F.lit(0), full.cast("int")), lambda i: F.struct(
        F.when(i < full, F.col(size)).otherwise(last).alias("words"), position(i).alias("position")))
    mix = F.struct(F.col(size).alias("size"), F.col(f"{of}.source_size").alias("source_size"),
                   F.col(f"{of}.target").alias("target"), (full * F.col(size) + last).cast("long").alias("taken"),
                   F.filter(every, lambda p: p.words > 0).alias("passes"))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], mix.alias(free_name(docs, "mix")))


def mix_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                  **options) -> DataFrame:
    """The mixed corpus: the documents in training order, repeated or left out as the mix has it.

    A document that is taken in part keeps its first words, joined by single spaces.
    """
    mix = free_name(docs, "mix")
    taken = plan_mix(docs, id, text, source, **options)
    name = free_name(docs, "pass")
    rows = taken.withColumn(name, F.explode(f"{mix}.passes"))
    words = F.slice(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)), F.lit(1), F.col(f"{name}.words").cast("int"))
    cut = F.when(F.col(f"{name}.words") < F.col(f"{mix}.size"), F.array_join(words, " ")).otherwise(F.col(text))
    return (rows.withColumn(text, cut).orderBy(f"{name}.position", id)
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
