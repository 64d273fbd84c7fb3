"""Alert states from per-instant condition hits, and alert texts.

``hold`` is gaps and islands over grid indices: within one series, a run is
a maximal sequence of consecutive hit instants. An instant is ``pending``
until the run has lasted the hold time, then ``firing``; the first instant
after a run that fired is ``resolved``, once. One window (partitioned by
the series, ordered by instant) gives the run starts and ends; a series has
at most one row per grid instant, so its partition is bounded by the grid.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.operators.metrics import Grid, label


def hold(hits: DataFrame, keys: list[str], grid: Grid, hold_s: int | Column, value: str = "value") -> DataFrame:
    """Alert states for hits (keys, ``k``, value): pending, firing and resolved rows.

    Columns: keys, ``k``, ``eval_ts``, ``state``, ``active_since``, ``value``
    (null for resolved). A resolved row is only emitted for an instant on the
    grid. ``hold_s`` may be a column of the keys.
    """
    hold_for = hold_s if isinstance(hold_s, Column) else F.lit(hold_s)
    w = Window.partitionBy(*keys).orderBy("k")
    prev = F.lag("k").over(w)
    nxt = F.lead("k").over(w)
    starts = hits.withColumn("_new", prev.isNull() | (F.col("k") - prev != 1)).withColumn(
        "_last", nxt.isNull() | (nxt - F.col("k") != 1)
    )
    runs = starts.withColumn(
        "_start", F.max(F.when(F.col("_new"), F.col("k"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    held = (F.col("k") - F.col("_start")) * F.lit(grid.step_s) >= hold_for
    active = runs.select(
        *keys,
        "k",
        F.when(held, F.lit("firing")).otherwise(F.lit("pending")).alias("state"),
        grid.ts(F.col("_start")).alias("active_since"),
        F.col(value).cast("double").alias("value"),
        F.col("_last"),
    )
    resolved = active.where(F.col("_last") & (F.col("state") == "firing")).select(
        *keys,
        (F.col("k") + 1).alias("k"),
        F.lit("resolved").alias("state"),
        "active_since",
        F.lit(None).cast("double").alias("value"),
    ).where(F.col("k") <= grid.last_k())
    out = active.drop("_last").unionByName(resolved)
    return out.withColumn("eval_ts", grid.ts(F.col("k")))


def value_text(v: Column) -> Column:
    """Shortest decimal text of a double: integers without a fraction, '' for null."""
    integral = (v == F.floor(v)) & (F.abs(v) < F.lit(1e15))
    as_text = v.cast("string")
    # 1.25E-7: the digits without their point, which belongs behind digit 1 + exponent
    digits = F.rtrim(F.replace(F.regexp_extract(as_text, r"([0-9.]+)E", 1), F.lit("."), F.lit("")), F.lit("0"))
    whole = F.regexp_extract(as_text, r"E(-?[0-9]+)$", 1).try_cast("int") + 1
    shifted = F.when(whole <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)).when(
        F.length(digits) <= whole, F.rpad(digits, whole, F.lit("0"))
    ).otherwise(F.concat(F.left(digits, whole), F.lit("."), F.substring(digits, whole + 1, F.length(digits))))
    plain = F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), shifted)
    return (
        F.when(v.isNull(), F.lit(""))
        .when(F.isnan(v), F.lit("NaN"))
        .when(integral, v.cast("bigint").cast("string"))
        .when(F.contains(as_text, F.lit("E")), plain)
        .otherwise(as_text)
    )


_PLACEHOLDER = re.compile(r"\{\{\s*\$value\s*\}\}|\{\{\s*\$labels\.(\w+)\s*\}\}")


def render(text: str, value: str = "value", labels: str = "labels") -> Column:
    """Fill ``{{ $value }}`` and ``{{ $labels.x }}`` in an alert text template."""
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(text):
        if m.start() > pos:
            parts.append(F.lit(text[pos:m.start()]))
        parts.append(label(m.group(1), labels) if m.group(1) else value_text(F.col(value)))
        pos = m.end()
    if pos < len(text):
        parts.append(F.lit(text[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def fired(states: DataFrame) -> DataFrame:
    """Each run of an alert that fired: rule, series, labels and fired_at, its first firing instant."""
    firing = states.where(F.col("state") == "firing")
    return firing.groupBy("rule", "series", "labels", "active_since").agg(F.min("eval_ts").alias("fired_at")).drop("active_since")


def digest(alerts: DataFrame) -> DataFrame:
    """One notification per instant from firing and resolved alerts.

    Title: summaries, body: descriptions, each followed by a newline, firing
    alerts first, then by series text.
    """
    sent = alerts.where(F.col("state").isin("firing", "resolved"))
    item = F.struct(
        F.when(F.col("state") == "firing", F.lit(0)).otherwise(F.lit(1)).alias("o"),
        F.col("series"),
        F.col("summary"),
        F.col("description"),
    )
    grouped = sent.groupBy("eval_ts").agg(F.array_sort(F.collect_list(item)).alias("items"))
    return grouped.select(
        "eval_ts",
        F.array_join(F.transform("items", lambda i: F.concat(i["summary"], F.lit("\n"))), "").alias("title"),
        F.array_join(F.transform("items", lambda i: F.concat(i["description"], F.lit("\n"))), "").alias("body"),
        F.size("items").cast("bigint").alias("alerts"),
    )
