"""Short codes for vectors: each part of a vector is replaced by the nearest entry of its codebook.

Codebooks are refined by exact rounds of nearest entry and mean, over balls of
vectors instead of single ones. For each block of vectors and each part, a tree of
balls is built from the middle out: anchors far from each other gather the points
around them, the closest anchors are joined upwards, and each anchor's own points are
split in the same way downwards. Every ball keeps its points' sum and number.

A round walks down each tree with the list of entries that may be nearest to a ball's
points. The list shrinks on the way; where one entry is left, it owns the ball, and
the kept sum and number stand for all points. Only points of balls that stay
disputed to the end are compared one by one. All numbers are whole, so the result
does not depend on blocks or order.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.session import fresh_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: A component becomes the floor of this many times its value.
SCALE = 4096
#: Vectors in a block, and points in a ball that is not split further, at most.
BLOCK = 1 << 13
LEAF = 96
#: Components up to this size have exact distances as 64-bit floats; larger ones are whole numbers of any size.
EXACT = 1 << 20


def _squares(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(-1)


def _anchors(points: np.ndarray) -> np.ndarray:
    """The anchor that each point belongs to; about the root of their number, fewer if points are equal."""
    owner, chosen = np.zeros(len(points), np.int64), [0]
    away = np.sqrt(_squares(points - points[0]).astype(float))
    while len(chosen) ** 2 < len(points):
        farthest = int(away.argmax())
        if not away[farthest]:
            break
        apart = np.sqrt(_squares(points[chosen] - points[farthest]).astype(float))
        open_ = np.flatnonzero(2 * away > apart[owner])  # nearer points than half the way can't change hands
        to_new = np.sqrt(_squares(points[open_] - points[farthest]).astype(float))
        won = to_new < away[open_]
        owner[open_[won]], away[open_[won]] = len(chosen), to_new[won]
        chosen.append(farthest)
    return owner


def _joined(points: np.ndarray, groups: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of balls to join, smallest joint ball first; the nth pair makes ball ``len(groups) + n``."""
    n = len(groups)
    centre = np.array([points[g].mean(0, dtype=float) for g in groups])
    radius = np.array([np.sqrt(_squares(points[g] - c).max()) for g, c in zip(groups, centre)])
    size = np.array([len(g) for g in groups], float)
    name, pairs = list(range(n)), []
    cost = np.sqrt(_squares(centre[:, None] - centre)) + radius[:, None] + radius
    np.fill_diagonal(cost, np.inf)
    for new in range(n, 2 * n - 1):
        a, b = divmod(int(cost.argmin()), n)
        pairs.append((name[a], name[b]))
        name[a] = new
        middle = (centre[a] * size[a] + centre[b] * size[b]) / (size[a] + size[b])
        radius[a] = max(np.sqrt(_squares(centre[i] - middle)) + radius[i] for i in (a, b))
        centre[a], size[a] = middle, size[a] + size[b]
        cost[b], cost[:, b] = np.inf, np.inf
        open_ = np.isfinite(cost[a])
        cost[a, open_] = cost[open_, a] = np.sqrt(_squares(centre[open_] - middle)) + radius[open_] + radius[a]
    return pairs


class BallTree:
    """Nested balls over one part of a block's vectors. A ball holds the points from ``begin`` to ``end``."""

    def __init__(self, points: np.ndarray):
        order, begin, end, children, depth = [], [], [], [], []
        todo, done = [(np.arange(len(points)), None, 0, -1)], 0
        while todo:
            own, joins, level, parent = todo.pop()
            if joins is None and len(own) > LEAF:
                owner = _anchors(points[own])
                groups = np.split(own[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner))[:-1])
                if len(groups) > 1:
                    made = [(g, None) for g in groups]
                    for a, b in _joined(points, groups):
                        made.append((np.concatenate([made[a][0], made[b][0]]), (made[a], made[b])))
                    joins = made[-1][1]
            here = len(begin)
            begin.append(done)
            end.append(done + len(own))
            children.append([-1, -1])
            depth.append(level)
            if parent >= 0:
                children[parent][children[parent][0] >= 0] = here
            if joins is None:
                order.append(own)
                done += len(own)
            else:
                todo.extend((own, inner, level + 1, here) for own, inner in reversed(joins))
        self.order = np.concatenate(order)
        self.points = points[self.order]
        self.begin, self.end, self.children = np.array(begin), np.array(end), np.array(children)
        self.sums = np.concatenate([np.zeros((1, points.shape[1]), points.dtype), np.cumsum(self.points, 0)])
        self.sums = self.sums[self.end] - self.sums[self.begin]
        self.centre = self.sums // (self.end - self.begin)[:, None]
        self.radius = np.zeros(len(begin))
        depth = np.array(depth)
        for level in range(depth.max() + 1):
            balls = np.flatnonzero(depth == level)
            sizes = (self.end - self.begin)[balls]
            at = np.cumsum(sizes) - sizes
            places = np.arange(sizes.sum()) + np.repeat(self.begin[balls] - at, sizes)
            away = _squares(self.points[places] - np.repeat(self.centre[balls], sizes, 0)).astype(float)
            self.radius[balls] = np.sqrt(np.maximum.reduceat(away, at))

    def owners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls and their owning entries, then disputed points and their nearest entries (the first of equals)."""
        _, first = np.unique(entries.astype(str), axis=0, return_index=True)
        open_ = np.zeros((1, len(entries)), bool)
        open_[0, first] = True  # an entry equal to an earlier one is never chosen
        apart = np.sqrt(_squares(entries[:, None] - entries).astype(float))
        balls, owned, single = np.zeros(1, np.int64), [], []
        while len(balls):
            away = np.where(open_, _distances(self.centre[balls], entries).astype(float), np.inf)
            best = away.argmin(1)
            # Beyond the plane halfway between two entries by more than the radius, the farther one is out.
            lead = away - away[np.arange(len(balls)), best][:, None]
            open_ = open_ & ~(lead > 2 * self.radius[balls][:, None] * apart[best] * (1 + 1e-9) + 1e-3)
            alone = open_.sum(1) == 1
            owned.append((balls[alone], best[alone]))
            leaf = ~alone & (self.children[balls, 0] < 0)
            single.append((balls[leaf], open_[leaf]))
            inner = ~alone & ~leaf
            balls, open_ = self.children[balls[inner]].reshape(-1), np.repeat(open_[inner], 2, 0)
        leaves, open_ = np.concatenate([s[0] for s in single]), np.concatenate([s[1] for s in single])
        sizes = (self.end - self.begin)[leaves]
        points = np.arange(sizes.sum()) + np.repeat(self.begin[leaves] - (np.cumsum(sizes) - sizes), sizes)
        away = _distances(self.points[points], entries)
        away[~np.repeat(open_, sizes, 0)] = np.iinfo(np.int64).max if away.dtype != object else away.max(initial=0) + 1
        nearest = away.argmin(1) if len(points) else points
        return *(np.concatenate([o[i] for o in owned]) for i in (0, 1)), points, nearest

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the points nearest to each entry."""
        balls, owner, points, nearest = self.owners(entries)
        sums, n = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        np.add.at(sums, owner, self.sums[balls])
        np.add.at(sums, nearest, self.points[points])
        np.add.at(n, owner, (self.end - self.begin)[balls])
        return sums, n + np.bincount(nearest, minlength=len(entries))

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry and squared distance, in the order in which the points were given."""
        balls, owner, points, nearest = self.owners(entries)
        found = np.zeros(len(self.points), np.int64)
        found[points] = nearest
        sizes = (self.end - self.begin)[balls]
        found[np.arange(sizes.sum()) + np.repeat(self.begin[balls] - (np.cumsum(sizes) - sizes), sizes)] = np.repeat(owner, sizes)
        code, error = np.zeros_like(found), np.zeros(len(found), self.points.dtype)
        code[self.order], error[self.order] = found, _squares(self.points - entries[found])
        return code, error


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exact."""
    if points.dtype == object or entries.dtype == object:
        return _squares(points[:, None] - entries[None])
    product = points.astype(float) @ entries.T.astype(float)
    return (_squares(points)[:, None] + _squares(entries) - 2 * product).astype(np.int64)


def _whole(vectors: pa.Array, scale: int) -> np.ndarray:
    """The scaled components' floors, a row for each vector."""
    found = np.floor(np.asarray(vectors.flatten()).astype(float).reshape(len(vectors), -1) * scale)
    if np.abs(found).max(initial=0) <= EXACT:
        return found.astype(np.int64)
    return np.array([[int(x) for x in row] for row in found.tolist()], object)


def plant_trees(vectors: DataFrame, id: str, vector: str, keep: list[str], parts: int, scale: int) -> DataFrame:
    """The balls of each block of vectors, written and read again: rows (the id and ``keep`` columns), trees."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK:
                yield from blocks(pa.Table.from_batches(held), False)
                held = [pa.Table.from_batches(held).slice(sum(map(len, held)) // BLOCK * BLOCK).combine_chunks()]
                held = held[0].to_batches()
        if held:
            yield from blocks(pa.Table.from_batches(held), True)

    def blocks(table: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(table) if last else len(table) // BLOCK * BLOCK, BLOCK):
            block = table.slice(at, BLOCK).combine_chunks()
            points = _whole(block[vector].chunk(0), scale)
            trees = [pickle.dumps(BallTree(part)) for part in np.split(points, parts, 1)]
            rows = pa.StructArray.from_arrays([block[c].chunk(0) for c in names], names=names)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), rows),
                 pa.array([trees], pa.list_(pa.binary()))], names=["rows", "trees"])

    names = [id, *keep]
    schema = T.StructType([T.StructField("rows", T.ArrayType(vectors.select(*names).schema)),
                           T.StructField("trees", T.ArrayType(T.BinaryType()))])
    path = fresh_path(vectors.sparkSession, "balls")
    vectors.select(*names, vector).mapInArrow(plant, schema).write.parquet(path)
    return vectors.sparkSession.read.schema(schema).parquet(path)


def refined(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry moved to the floored mean of the parts nearest to it; unused ones stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                found = [pickle.loads(tree.as_py()).totals(book) for tree, book in zip(block, codebooks)]
                rows = [(p, e, int(n), [str(x) for x in total]) for p, (sums, ns) in enumerate(found)
                        for e, (total, n) in enumerate(zip(sums, ns)) if n]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["part", "entry", "n", "sums"])

    sums = trees.select("trees").mapInArrow(add, "part long, entry long, n long, sums array<string>")
    each = sums.select("part", "entry", "n", F.posexplode("sums").alias("at", "sum"))
    means = each.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
    out = [book.copy() for book in codebooks]
    for part, entry, at, n, total in means.collect():  # as many rows as all codebooks have components
        out[part][entry, at] = int(total) // n
    return out


def compress(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", keep: list[str] | None = None,
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks: id, the ``keep`` columns, codes (array, one per part) and error.

    Vectors are cut into ``parts`` equal parts. A codebook starts as that part
    of the vectors with the smallest ids. ``error`` is the sum of squared
    distances between scaled parts and entries, null where no long holds it. Vectors that are null, empty or
    hold a null or non-finite component are left out, and so are vectors of
    another length than the one with the smallest id, which no entry could
    match. A table without vectors gives no codes and empty codebooks. Rows that
    repeat an id are coded one by one.
    """
    keep = keep or []
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    good = vectors.where(sound & (F.size(vector) > 0))
    start = good.select(vector).orderBy(id, vector).limit(entries).toArrow()[vector].combine_chunks()
    schema = T.StructType([*vectors.select(id, *keep).schema, T.StructField("codes", T.ArrayType(T.IntegerType())),
                           T.StructField("error", T.LongType())])
    if not len(start):
        return vectors.sparkSession.createDataFrame([], schema), [np.zeros((0, 0), np.int64)] * parts
    length = len(start[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = start.filter(pc.equal(pc.list_value_length(start), length))
    trees = plant_trees(good.where(F.size(vector) == length), id, vector, keep, parts, scale)
    codebooks = np.split(_whole(start, scale), parts, 1)
    for _ in range(rounds):
        codebooks = refined(trees, codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in zip(batch.column(0), batch.column(1)):
                found = [pickle.loads(tree.as_py()).codes(book) for tree, book in zip(block, codebooks)]
                codes = np.stack([c for c, _ in found], 1).astype(np.int32)
                ends = np.arange(len(codes) + 1, dtype=np.int32) * parts
                yield pa.RecordBatch.from_arrays(
                    [*rows.values.flatten(), pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.reshape(-1))),
                     pa.array([e if e < 1 << 63 else None for e in sum(e for _, e in found).tolist()], pa.int64())], names=schema.names)

    return trees.select("rows", "trees").mapInArrow(code, schema), codebooks
