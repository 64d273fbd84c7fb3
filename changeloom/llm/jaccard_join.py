"""Documents whose word n-grams overlap by a given Jaccard similarity, joined into groups.

Two sets that similar share at least one token among the first few of each, in
any order of all tokens. With rare tokens first, hardly any other documents do.

1. Frequencies. All blocks count each token. Tokens of one document alone come
   first in every order and match nothing, so most documents drop out here.
2. Filters. The other documents are put into classes that share early tokens under
   one order, then split by a second order that breaks ties differently. Linked
   documents always stay together. A class needs one edge from each document
   to the first that shares a token, so no list of pairs arises.
3. Verification. Each class compares its sets. A document already joined to
   another is not compared with it again. A large class is cut into parts, and every pair
   of parts is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm import blocks as b
from changeloom.llm.components import components
from changeloom.llm.hot_keys import join_by_hot_keys
from changeloom.llm.text import hashed_words, mix, runs, slices, texts_of
from changeloom.session import fresh_path

SHINGLE = 4
SIMILAR = 85
#: Seeds of the orders among tokens of equal frequency.
ORDERS = (np.uint64(0), np.uint64(0xA0761D6478BD642F))
#: Tokens in one part of a class.
PART = 1 << 20

_SETS = "doc_id long, n_shingles long, signature binary, tokens binary, early array<array<bigint>>"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each text's distinct shingles, sorted by both."""
    hashes, bounds = hashed_words(texts, lower=True)
    of, n = texts_of(bounds), np.diff(bounds)
    grams = runs(hashes, size)
    inside = of[:len(grams)] == of[len(hashes) - len(grams):]
    found, owner = [grams[inside]], [of[:len(grams)][inside]]
    for short in range(1, size):  # a shorter text is one shingle
        alone = np.flatnonzero(n == short)
        if len(alone):
            found.append(mix(runs(hashes, short)[bounds[alone]], np.uint64(short)))
            owner.append(alone)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], found[new]


def _block_sets(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    owners, hashes, n = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for texts in slices(table["text"]):
        owner, own = shingle_sets(texts, size)
        owners.append(owner + n)
        hashes.append(own)
        n += len(texts)
    return np.concatenate(owners), np.concatenate(hashes)


def _sets(docs: DataFrame, id: str, text: str, size: int, similar: int) -> DataFrame:
    """Each document's set size; for those that may have a partner also its shared tokens and early tokens by order."""
    blocks, n = b.in_blocks(docs, id, text)
    octets = n * b.BLOCK_BYTES
    parts = octets // (6 * b.RANGE_HASHES) + 1

    def send(block: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
        hashes = _block_sets(table, size)[1]
        yield b.send(block, *np.unique(b.shorten(hashes), return_counts=True), parts)

    def choose(block: int, table: pa.Table, totals: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
        owner, hashes = _block_sets(table, size)
        often = b.received(totals)[np.unique(b.shorten(hashes), return_inverse=True)[1]] if len(hashes) else hashes
        n_all = np.bincount(owner, minlength=len(table))
        shared = often > 1
        early = n_all + (-similar * n_all // 100) + 1  # set size less the least overlap, plus one
        early -= n_all - np.bincount(owner[shared], minlength=len(table))
        at = np.searchsorted(owner, np.arange(len(table)))
        signs = [np.add.reduceat(np.append(mix(hashes, np.uint64(s)), np.uint64(0)), at) for s in (3, 5)]
        use = shared & (early > 0)[owner]
        owner, hashes, often = owner[use], hashes[use], often[use]
        ends = np.searchsorted(owner, np.arange(len(table) + 1))
        place = np.arange(len(owner)) - ends[owner]
        firsts = []
        for seed in ORDERS:
            tie = mix(hashes, seed)
            order = np.lexsort((tie, often, owner))
            first = order[place < early[owner]]
            firsts.append((hashes[first].view(np.int64), np.searchsorted(owner[first], np.arange(len(table) + 1))))
        chosen = np.diff(ends) > 0
        yield pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks(), pa.array(n_all.astype(np.int64)),
             pa.array([x.tobytes() + y.tobytes() if c else None for x, y, c in zip(*signs, chosen)], pa.binary()),
             pa.array([hashes[a:e].tobytes() if a < e else None for a, e in zip(ends[:-1], ends[1:])], pa.binary()),
             pa.array([[f[at[i]:at[i + 1]] for f, at in firsts] if c else None for i, c in enumerate(chosen)],
                      pa.list_(pa.list_(pa.int64())))],
            names=[c.split()[0] for c in _SETS.split(", ")])

    totals = b.total(b.each_block(blocks, send, b.SENT_ROWS))
    return b.each_block_with(blocks, totals, n, choose, _SETS)


def _classes(sets: DataFrame, similar: int) -> DataFrame:
    """(doc_id, class) of sets that may be linked. ``sets`` has doc_id, n_shingles and early."""
    spark = sets.sparkSession
    # Linked sets lie in one band of sizes or in neighbouring ones; each set counts for its own and the next.
    band = F.floor(F.log("n_shingles") / (-math.log(similar / 100) * 1.0001)).cast("int")
    banded = sets.select("doc_id", "early", F.explode(F.array(band, band + 1)).alias("band"))
    classed = sets.select("doc_id", F.lit(0).cast("long").alias("class"))
    for i in range(len(ORDERS)):
        tokens = banded.select("doc_id", "band", F.explode(F.col("early")[i]).alias("token")).join(classed, "doc_id")
        key = ["class", "token", "band"]
        edges = tokens.join(tokens.groupBy(*key).agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
                            .where("n > 1"), key).select("doc_id", "least")
        path = fresh_path(spark, "classes")
        components(edges).toDF("doc_id", "class").write.parquet(path)
        classed = spark.read.parquet(path)
    return classed


def linked(ids: np.ndarray, sizes: np.ndarray, tokens: list[np.ndarray], similar: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by similarity: a search from set to set over those not yet reached."""
    _, flat = np.unique(np.concatenate(tokens), return_inverse=True)
    ends = np.cumsum([len(t) for t in tokens])
    starts = ends - [len(t) for t in tokens]
    own = np.zeros(flat.max() + 1, bool)
    left = np.ones(len(ids), bool)
    links = []
    for root in range(len(ids)):
        if not left[root]:
            continue
        left[root] = False
        queue = [root]
        while queue:
            at = queue.pop()
            rest = np.flatnonzero(left & (100 * np.minimum(sizes, sizes[at]) >= similar * np.maximum(sizes, sizes[at])))
            if not len(rest):
                continue
            own[flat[starts[at]:ends[at]]] = True
            lengths = ends[rest] - starts[rest]
            begin = np.cumsum(lengths) - lengths
            spots = np.arange(lengths.sum()) + np.repeat(starts[rest] - begin, lengths)
            both = np.add.reduceat(own[flat[spots]].astype(np.int64), begin)
            own[flat[starts[at]:ends[at]]] = False
            near = rest[100 * both >= similar * (sizes[rest] + sizes[at] - both)]
            left[near] = False
            queue.extend(near.tolist())
            links.extend((int(ids[at]), int(ids[i])) for i in near)
    return links


def join_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = SHINGLE,
                 similar: int = SIMILAR) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    A document's set holds its distinct runs of ``size`` words, A-Z lower-cased,
    or all its words as one run if there are fewer. Documents are linked when
    their sets overlap by at least ``similar`` percent; ``component_id`` is the
    smallest id reachable by links. Null and empty texts have no shingles and
    no links. Rows that repeat an id are one node. Rows without an id are
    counted but not linked; their component is null.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "sets")
    _sets(docs, id, text, size, similar).write.parquet(path)
    sets = spark.read.parquet(path)
    open_ = sets.where("tokens IS NOT NULL AND doc_id IS NOT NULL")
    # Equal sets are one from here on.
    copies = open_.groupBy("signature", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copied = join_by_hot_keys(open_.select("doc_id", "signature", "n_shingles"), copies.where("n > 1"),
                              ["signature", "n_shingles"], "doc_id")
    firsts = open_.join(copies.select("signature", F.col("first").alias("doc_id")), ["signature", "doc_id"])
    firsts = firsts.dropDuplicates(["signature", "doc_id"])
    classes = _classes(firsts.select("doc_id", "n_shingles", "early"), similar)
    members = firsts.select("doc_id", "n_shingles", "tokens").join(classes, "doc_id")
    weight = firsts.select("doc_id", "n_shingles").join(classes, "doc_id").groupBy("class").agg(
        F.ceil(F.sum("n_shingles") / PART).cast("int").alias("parts"), F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))
    members = join_by_hot_keys(members, weight, ["class"], "doc_id").select("class", "doc_id", "n_shingles", "tokens", F.explode(tasks).alias("task"))

    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tokens = [np.frombuffer(t, np.uint64) for t in table["tokens"].to_pylist()]
        links = linked(np.asarray(table["doc_id"]), np.asarray(table["n_shingles"]), tokens, similar)
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    links = members.groupBy("class", "task").applyInArrow(verify, "a long, b long")
    edges = links.union(copied.select("doc_id", "first"))
    found = components(edges).toDF("doc_id", "component")
    return sets.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, similar: int = 80) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays.

    Rows without an id stay.
    """
    groups = join_similar(docs, id, text, size, similar)
    gone = groups.where("component_id < doc_id").select(F.col("doc_id").alias(id)).distinct()
    return docs.join(gone, id, "left_anti")
