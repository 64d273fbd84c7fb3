"""Histories read from captured changes: the periods in which rows held, and lost changes.

Both compare each change with the one before it of the same key, in the order
of the source log (``lsn``). The comparison runs over blocks of the log
(``blocked_prefix``), so a key that holds a large share of all changes is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.scan import blocked_prefix
from changeloom.operators import cdc
from changeloom.schemas import RowLayout

#: Log positions in one block; at most this many changes of a key are sorted together.
LOG_BLOCK = 1 << 16


def decoded_changes(records: DataFrame, layout: RowLayout, topic: str | None) -> DataFrame:
    """Each valid change once: the row columns, lsn, op and source_ts.

    Deletes carry their key only.
    """
    parsed = cdc.valid_changes(cdc.for_topics(records, topic), layout)
    rows = parsed.select(
        "topic", "partition", "offset",
        *cdc.row_columns(layout),
        F.col("env.payload.source.lsn").alias("lsn"),
        F.col("env.payload.op").alias("op"),
        F.timestamp_millis(F.col("env.payload.source.ts_ms")).alias("source_ts"),
    )
    return cdc.dedup_records(rows).drop("topic", "partition", "offset")


def row_periods(changes: DataFrame, layout: RowLayout) -> DataFrame:
    """One row per version of a row: key, period number, valid_from, valid_to, the other columns.

    ``changes`` comes from ``decoded_changes``; it is read twice, so callers
    with costly input write it first. A version starts at a change that leaves
    a row different from the one before (null equals null) or that follows
    nothing or a delete. It ends at the next start or delete, or never.
    """
    others = [n for n in layout.names if n != layout.key]
    state = F.struct("lsn", (F.col("op") != "d").alias("present"), F.struct(*others).alias("row"))
    paired = blocked_prefix(changes.withColumn("_state", state), [layout.key], "lsn", maxes={"_before": "_state"},
                            block=LOG_BLOCK)
    held = F.coalesce(F.col("_before.present"), F.lit(False))
    present = F.col("op") != "d"
    same = F.col("_before.row").eqNullSafe(F.col("_state.row"))
    marked = paired.select(
        layout.key, "lsn", "source_ts", F.col("_state.row").alias("row"),
        (present & ~(held & same)).cast("long").alias("starts"),
        (held & ~(present & same)).alias("ends"),
    )
    edges = marked.where((F.col("starts") == 1) | F.col("ends"))
    numbered = blocked_prefix(edges, [layout.key], "lsn", sums={"earlier": "starts"}, block=LOG_BLOCK)
    # a start opens the next period, and the same change may end the one before
    opened = F.when(F.col("starts") == 1, F.struct((F.col("earlier") + 1).alias("period"), F.col("source_ts").alias("valid_from"),
                                                   F.lit(None).cast("timestamp").alias("valid_to"), F.col("row")))
    closed = F.when(F.col("ends"), F.struct(F.col("earlier").alias("period"), F.lit(None).cast("timestamp").alias("valid_from"),
                                            F.col("source_ts").alias("valid_to"), F.lit(None).cast(marked.schema["row"].dataType).alias("row")))
    sides = numbered.select(layout.key, F.explode(F.array_compact(F.array(opened, closed))).alias("e"))
    periods = sides.groupBy(layout.key, F.col("e.period").alias("period")).agg(
        F.max("e.valid_from").alias("valid_from"), F.max("e.valid_to").alias("valid_to"), F.max("e.row").alias("row")
    )
    return periods.select(layout.key, "period", "valid_from", "valid_to", *[F.col(f"row.{n}").alias(n) for n in others])


def change_images(records: DataFrame) -> DataFrame:
    """Each valid change once: topic, record_key, lsn, op, source_ts and both images as JSON text."""
    rows = cdc.valid_changes(records).select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("record_key"),
        F.col("env.payload.source.lsn").alias("lsn"),
        F.col("env.payload.op").alias("op"),
        F.timestamp_millis(F.col("env.payload.source.ts_ms")).alias("source_ts"),
        F.col("env.payload.before").alias("before"),
        F.col("env.payload.after").alias("after"),
    )
    return cdc.dedup_records(rows).drop("partition", "offset")


def images_differ(a: Column, b: Column) -> Column:
    """Whether a field that both JSON objects hold has different values; fields of one side don't count."""
    def fields(image: Column) -> Column:
        values = F.from_json(image, "map<string,variant>")
        return F.transform_values(values, lambda _, v: F.coalesce(F.to_json(v), F.lit("null")))

    def differs(pair: Column) -> Column:
        return F.exists(F.map_keys(pair["a"]), lambda k: pair["b"][k] != pair["a"][k])

    # the one-element list keeps each image parsed once
    parsed = F.array(F.struct(fields(a).alias("a"), fields(b).alias("b")))
    return F.when(a == b, F.lit(False)).otherwise(F.coalesce(F.exists(parsed, differs), F.lit(False)))


def lost_changes(images: DataFrame) -> DataFrame:
    """Changes that don't continue the row that the same key's previous change left.

    ``images`` comes from ``change_images``. Updates and deletes must find the
    row that they name as their before image, inserts must find none, and a
    snapshot read must find the row that it reads (a key's first read may
    find none).
    """
    state = F.struct("lsn", "source_ts", F.when(F.col("op") != "d", F.col("after")).alias("row"))
    paired = blocked_prefix(images.withColumn("_state", state), ["topic", "record_key"], "lsn", maxes={"_left": "_state"},
                            block=LOG_BLOCK)
    left = F.col("_left.row")
    lost = (
        F.when(F.col("op") == "c", left.isNotNull())
        .when(F.col("op") == "r", F.col("_left").isNotNull() & (left.isNull() | images_differ(left, F.col("after"))))
        .when(F.col("op").isin("u", "d"), left.isNull() | images_differ(left, F.col("before")))
    )
    return paired.where(lost).select(
        "topic", "record_key", "lsn", "op", "source_ts",
        F.col("_left.lsn").alias("previous_lsn"), F.col("_left.source_ts").alias("previous_ts"),
    )
