"""Starting a live copy of a table: a snapshot read in chunks while its changes are applied.

Chunks and changes go to one keyed table, in which the row left by the latest
change wins (``changes.read_state``). Every chunk row carries the position of the
change that left it so. A chunk thus never undoes a newer change, and it never
brings back a deleted row, since deletes stay in the table with their position. The
changes start at a position no later than the first chunk's read, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.streaming import changes


def key_ranges(rows: DataFrame, key: str, chunk_rows: int) -> list[tuple[str | None, str | None]]:
    """Bounds (from, up to and not including) of key ranges with about ``chunk_rows`` keys each; open at both ends."""
    keys = rows.select(key).distinct()
    n = -(-keys.count() // chunk_rows)
    if n < 2:
        return [(None, None)]
    firsts = keys.repartitionByRange(n, key).groupBy(F.spark_partition_id()).agg(F.min(key).alias("first"))
    cuts = sorted(r["first"] for r in firsts.collect())[1:]  # one for each chunk
    return list(zip([None, *cuts], [*cuts, None]))


def in_range(key: Column, bounds: tuple[str | None, str | None]) -> Column:
    low, high = bounds
    return (F.lit(True) if low is None else key >= low) & (F.lit(True) if high is None else key < high)


def plan_chunks(spark: SparkSession, root: str, rows: Callable[[], DataFrame], key: str, chunk_rows: int) -> list[tuple]:
    """The key ranges of a copy, fixed at its first start and read again by every later one."""
    if not changes.committed(spark, f"{root}/plan"):
        ranges = [(i, *r) for i, r in enumerate(key_ranges(rows(), key, chunk_rows))]
        spark.createDataFrame(ranges, "chunk int, low string, high string").write.mode("overwrite").parquet(f"{root}/plan")
    return [(r["low"], r["high"]) for r in spark.read.parquet(f"{root}/plan").orderBy("chunk").collect()]


def copy_chunks(spark: SparkSession, root: str, ranges: list[tuple], read: Callable[[int, tuple], DataFrame],
                at_once: int = 1) -> int:
    """Copy all chunks not yet finished into the keyed table ``root/rows``; returns how many were copied now.

    ``read`` gives a chunk's present rows (row columns, last_lsn, last_op) from
    its number and range. ``at_once`` chunks are copied side by side, each finished
    on its own.
    """
    def copy(number: int) -> bool:
        batch_id = -2 - number  # apart from those of micro-batches and of a compacted table
        if changes.committed(spark, changes.batch_folder(f"{root}/rows", batch_id)):
            return False
        changes.write_batch(read(number, ranges[number]), f"{root}/rows", batch_id)
        return True

    copied = 0
    with ThreadPoolExecutor(at_once) as pool:
        for first in range(0, len(ranges), at_once):
            copied += sum(pool.map(copy, range(first, min(first + at_once, len(ranges)))))
    return copied
