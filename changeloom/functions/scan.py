"""Running totals within ordered groups that may be very large.

A window partitioned by the group key alone puts a whole group in one task;
a log file or a series holding a third of all rows would then be sorted by one
core. ``blocked_prefix`` splits each group into fixed-size blocks of its
order column, so every window partition holds at most ``block`` rows:

1. per block: the block's total (one partial aggregate);
2. per group: the exclusive running total over its blocks (a window over
   block totals only, ``rows / block`` rows per group);
3. per row: the block's base plus the exclusive running total inside the block
   (a window over ``(group, block)``, sharing the join's shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def blocked_prefix(
    df: DataFrame,
    group: list[str],
    order: str,
    sums: dict[str, str] | None = None,
    maxes: dict[str, str] | None = None,
    block: int = 65536,
) -> DataFrame:
    """Add exclusive running sums and maxima per group, in ``order``.

    ``order`` must be a positive integer column (a line number); rows with
    ``order`` in the same run of ``block`` values share a block. ``sums``
    maps output column to input column for running sums (0 for the first
    row), ``maxes`` likewise for running maxima (null for the first row).
    Each output covers rows strictly before the current one.
    """
    sums = sums or {}
    maxes = maxes or {}
    own = "_"  # begins no column's name
    while any(c.startswith(own) for c in df.columns):
        own += "_"
    blk = f"{own}block"
    rows = df.withColumn(blk, F.floor((F.col(order) - 1) / F.lit(block)))
    aggs: list[Column] = [F.sum(c).alias(f"{own}sum_{o}") for o, c in sums.items()]
    aggs += [F.max(c).alias(f"{own}max_{o}") for o, c in maxes.items()]
    blocks = rows.groupBy(*group, blk).agg(*aggs)
    before = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select(
        *group,
        blk,
        *[F.coalesce(F.sum(f"{own}sum_{o}").over(before), F.lit(0)).alias(f"{own}before_{o}") for o in sums],
        *[F.max(f"{own}max_{o}").over(before).alias(f"{own}most_{o}") for o in maxes],
    )
    joined = rows.join(bases, [*group, blk], "inner")
    inside = Window.partitionBy(*group, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    for o, c in sums.items():
        out = out.withColumn(o, F.col(f"{own}before_{o}") + F.coalesce(F.sum(c).over(inside), F.lit(0)))
    for o, c in maxes.items():
        out = out.withColumn(o, F.greatest(F.col(f"{own}most_{o}"), F.max(c).over(inside)))
    drop = [blk] + [f"{own}before_{o}" for o in sums] + [f"{own}most_{o}" for o in maxes]
    return out.drop(*drop)
