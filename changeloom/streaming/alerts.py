"""Continuous evaluation of the alert rule set over a stream of metric samples, in two queries.

The first summarizes every series at every instant (``metrics.summarize``) and
gives out an instant's summaries once the watermark has passed it. Each micro-batch
of closed instants goes through the same conditions as in the batch job, and what
they hit is appended to a table.

The second follows that table. How long a series has been hit is keyed state, and an
event-time timeout resolves an alert at the first instant without a hit. Its watermark
moves with marks that the first query writes after the hits of an instant range.

An instant closes when samples ``lateness_s`` older than the newest one are no
longer expected, plus the ten minutes of the longest window; later samples no
longer change it.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from changeloom.operators.metrics import Grid
from changeloom.operators.rules import RULES, AlertRule, Context, by_rule, find_hits, summaries, with_texts
from changeloom.streaming import changes

HITS = "rule string, series string, labels string, k long, value double, hold_s int, mark timestamp"
_STATES = "rule string, series string, labels string, k long, state string, since long, value double"


def write_mark(spark: SparkSession, root: str, batch_id: int, grid: Grid, last_k: int) -> None:
    """Note that all hits up to an instant are written."""
    mark = F.timestamp_micros(F.unix_micros(grid.ts(F.lit(last_k))) + 1000)
    row = spark.range(1).select(*[F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in HITS.split(", "))])
    changes.write_batch(row.withColumns({"k": F.lit(last_k).cast("long"), "mark": mark}), f"{root}/hits/kind=mark", batch_id)


def _last_mark(spark: SparkSession, root: str, batch_id: int) -> int:
    return spark.read.parquet(changes.batch_folder(f"{root}/hits/kind=mark", batch_id)).first()["k"]


def write_hits(closed: DataFrame, batch_id: int, root: str, start: datetime, step_s: int, rules: tuple[AlertRule, ...]) -> None:
    """Append what the rules hit in one micro-batch of closed instants to ``root/hits``, then a mark.

    A replayed batch starts from the same instant, so it adds nothing.
    """
    spark = closed.sparkSession
    changes.write_batch(closed, f"{root}/summaries", batch_id)
    instants = spark.read.parquet(changes.batch_folder(f"{root}/summaries", batch_id))
    before = _last_mark(spark, root, batch_id - 1)
    last_k = instants.agg(F.max("k")).first()[0]
    grid = Grid(start, step_s, None)
    if last_k is not None:
        grid = Grid(start, step_s, grid.ts(F.lit(last_k)), first_k=before + 1)
        hits = find_hits(rules, Context(spark, None, grid, instants=instants))
        hits = hits.withColumns({"hold_s": by_rule(rules, lambda r: F.lit(r.hold_s)), "mark": grid.ts(F.lit(before + 1))})
        changes.write_batch(hits, f"{root}/hits/kind=hit", batch_id)
    write_mark(spark, root, batch_id, grid, before if last_k is None else last_k)


def stream_hits(samples: DataFrame, root: str, checkpoint: str, start: datetime, step_s: int = 30, lateness_s: int = 60,
                rules: tuple[AlertRule, ...] = RULES, trigger: dict | None = None) -> StreamingQuery:
    """Evaluate the rules' conditions continuously; hits are appended to ``root/hits``."""
    grid = Grid(start, step_s, None)
    write_mark(samples.sparkSession, root, -1, grid, -1)
    closed = summaries(samples, grid, lateness_s)
    return changes.start(closed, lambda df, bid: write_hits(df, bid, root, start, step_s, rules), checkpoint, trigger)


def stream_states(spark: SparkSession, root: str, checkpoint: str, start: datetime, step_s: int = 30,
                  rules: tuple[AlertRule, ...] = RULES, trigger: dict | None = None) -> StreamingQuery:
    """Follow the hits under ``root``; alert states with their texts are appended to ``root/states``."""
    grid = Grid(start, step_s, None)
    start_ms = grid.start_us // 1000

    def hold(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if pd.isna(key[0]):  # marks only move the watermark
            return
        since, last, hold_s = state.get if state.exists else (None, None, 0)
        rows = []

        def resolve() -> None:
            if since is not None and (last - since) * step_s >= hold_s:
                rows.append((*key, last + 1, "resolved", since, None))

        if state.hasTimedOut:
            resolve()
            state.remove()
        else:
            hits = pd.concat(list(chunks)).sort_values("k")
            for k, value, hold_s_now in zip(hits["k"].tolist(), hits["value"].tolist(), hits["hold_s"].tolist()):
                if since is None or k != last + 1:
                    resolve()
                    since = k
                last, hold_s = k, hold_s_now
                rows.append((*key, k, "firing" if (k - since) * step_s >= hold_s else "pending", since, value))
            state.update((since, last, int(hold_s)))
            state.setTimeoutTimestamp(start_ms + (last + 1) * step_s * 1000 - 1)
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _STATES.split(", ")])

    hits = spark.readStream.schema(HITS).parquet(f"{root}/hits").withWatermark("mark", "1 millisecond")
    states = hits.groupBy("rule", "series", "labels").applyInPandasWithState(
        hold, _STATES, "since long, last long, hold_s int", "append", GroupStateTimeout.EventTimeTimeout)
    states = states.select("*", grid.ts(F.col("k")).alias("eval_ts"), grid.ts(F.col("since")).alias("active_since"))
    return changes.start(with_texts(rules, states), lambda df, bid: changes.write_batch(df, f"{root}/states", bid), checkpoint, trigger)
