"""How far the columns of a newer table have moved from an older one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.scan import blocked_prefix


def _counts(old: DataFrame, new: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """Rows of each table per column and value: feature, value, old, new."""
    def values(df: DataFrame, is_old: int) -> DataFrame:
        pairs = df.select(*[F.col(c).cast(kind).alias(c) for c in columns]).unpivot([], columns, "feature", "value")
        return pairs.select("feature", "value", F.lit(is_old).alias("is_old"))

    both = values(old, 1).unionByName(values(new, 0))
    return both.groupBy("feature", "value").agg(F.sum("is_old").alias("old"), F.sum(1 - F.col("is_old")).alias("new"))


def _share(part: Column, whole: Column | int) -> Column:
    return F.try_divide(part, whole if isinstance(whole, Column) else F.lit(whole))


def column_drift(old: DataFrame, new: DataFrame, categories: list[str], amounts: list[str]) -> DataFrame:
    """One row per column: feature, distance, unseen, old_nulls, new_nulls.

    Categories, null being one, are compared by the total variation distance:
    half the summed differences between the tables' shares. Integer amounts,
    nulls left out, are compared by the greatest difference between the shares
    of rows up to any amount. Both lie between 0 and 1 and are null when one
    side has no values. ``unseen`` counts new rows whose category the old table
    lacks, or whose amount lies outside the old table's range (0 without one).
    """
    n_old, n_new = old.count(), new.count()
    nulls = [_share(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(side))), F.lit(0)), n).alias(f"{side}_nulls")
             for side, n in (("old", n_old), ("new", n_new))]
    by_category = _counts(old, new, categories, "string").groupBy("feature").agg(
        (F.sum(F.abs(_share(F.col("old"), n_old) - _share(F.col("new"), n_new))) / 2).alias("distance"),
        F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("unseen"),
        *nulls,
    )

    counts = _counts(old, new, amounts, "long")
    known = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        F.sum(F.when(known, F.col("old"))).alias("all_old"),
        F.sum(F.when(known, F.col("new"))).alias("all_new"),
        F.min(F.when(F.col("old") > 0, F.col("value"))).alias("low"),
        F.max(F.when(F.col("old") > 0, F.col("value"))).alias("high"),
        *nulls,
    )
    below = blocked_prefix(counts.where(known), ["feature"], "value", sums={"old_below": "old", "new_below": "new"})
    up_to = below.join(totals.select("feature", "all_old", "all_new", "low", "high"), "feature")
    gap = F.abs(_share(F.col("old_below") + F.col("old"), F.col("all_old")) - _share(F.col("new_below") + F.col("new"), F.col("all_new")))
    outside = (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    by_amount = up_to.groupBy("feature").agg(F.max(gap).alias("distance"), F.sum(F.when(outside, F.col("new")).otherwise(0)).alias("unseen"))
    of_amounts = totals.join(by_amount, "feature", "left").select(
        "feature", "distance", F.coalesce("unseen", F.lit(0)).alias("unseen"), "old_nulls", "new_nulls"
    )
    return by_category.unionByName(of_amounts)
