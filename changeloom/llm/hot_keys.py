"""Joins by keys of which a few may be held by a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.session import fresh_path

#: A key is hot if more than one in so many rows have it. There are fewer hot keys than this.
SHARE = 1024
#: Tasks over which the rows of a hot key are dealt.
SPREAD = 64


def join_by_hot_keys(rows: DataFrame, counted: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Inner join of ``rows`` with ``counted``, which has one row per key and the key's number of rows as ``n``.

    The rows of a hot key are dealt out by hash of column ``by``, and the key's one row
    is copied to each share. The only broadcast table is that of hot keys, which are fewer
    than SHARE. ``counted`` is written first, as it is read three times. Null keys match nothing.
    """
    path = fresh_path(rows.sparkSession, "counted_keys")
    counted.write.parquet(path)
    counted = rows.sparkSession.read.parquet(path)
    hot = F.col("n") > F.lit((counted.agg(F.sum("n")).first()[0] or 0) / SHARE)
    marks = F.broadcast(counted.where(hot).select(*keys, F.lit(True).alias("_hot")))
    share = F.when(F.col("_hot"), F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int")).otherwise(F.lit(0))
    dealt = rows.join(marks, keys, "left").withColumn("_share", share).drop("_hot")
    shares = F.when(hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(counted.withColumn("_share", F.explode(shares)).drop("n"), [*keys, "_share"]).drop("_share")
