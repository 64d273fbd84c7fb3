"""Log shipping that keeps running: container log lines read as a stream, log events written to daily indices.

The state of a file is its length so far and, for each output stream, the event
that is still open. Each micro-batch goes on from there, and a restart from the
last finished one, so where the lines are cut into micro-batches makes no difference.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from changeloom.operators.logs import daily_index, parse_lines
from changeloom.streaming import changes

_ENTRY = ["log_offset", "host", "at", "stream", "piece", "partial"]
_EVENT = "log_file_path string, log_offset long, host string, at long, stream string, message string"


def _joined(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The events that a micro-batch's lines of one file finish."""
    length, open_ = state.get if state.exists else (0, "[]")
    lines = pd.concat(list(chunks)).sort_values("line_no")
    lines["log_offset"] = length + lines["nbytes"].cumsum() - lines["nbytes"]
    entries = lines.loc[lines["ok"], _ENTRY]
    if open_ != "[]":
        entries = pd.concat([pd.DataFrame(json.loads(open_), columns=_ENTRY), entries])
    entries = entries.reset_index(drop=True)
    ends = ~entries["partial"].astype(bool)
    by_stream = ends.groupby(entries["stream"])
    alone = ends & by_stream.shift(fill_value=True)
    split, events, open_ = entries[~alone], [], []
    for _, pieces in split.groupby(["stream", (by_stream.cumsum() - ends)[~alone]], sort=False):
        rows = list(pieces.itertuples(index=False, name=None))
        event = [*rows[0][:4], "".join(row[4] for row in rows), bool(rows[-1][5])]
        (open_ if event[5] else events).append(event)
    state.update((int(length + lines["nbytes"].sum()), json.dumps(open_)))
    done = pd.concat([entries[alone], pd.DataFrame(events, columns=_ENTRY)]) if events else entries[alone]
    done = done.rename(columns={"piece": "message"}).assign(log_file_path=key[0])
    yield done[[column.split()[0] for column in _EVENT.split(", ")]]


def log_events(lines: DataFrame) -> DataFrame:
    """Finished events of a stream of log lines (host, path, line_no, line), with their daily index.

    Each file's lines arrive in order; within a micro-batch their order is
    free. A task holds one file's lines of one micro-batch, which the
    source's limit on a micro-batch bounds.
    """
    entries = parse_lines(lines).select("host", "path", "line_no", F.coalesce(F.unix_micros("ts"), F.lit(0)).alias("at"), "stream",
                                        "piece", "partial", "ok", "nbytes")
    events = entries.groupBy("path").applyInPandasWithState(
        _joined, _EVENT, "length long, open string", "append", GroupStateTimeout.NoTimeout)
    ts = F.timestamp_micros("at")
    return events.select("log_file_path", "log_offset", "host", ts.alias("event_ts"), "stream", "message",
                         daily_index(ts).alias("_index"))


def ship_logs(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the events of a stream of log lines to ``table``, each once."""
    return changes.start(log_events(lines), lambda df, bid: changes.write_batch(df, table, bid), checkpoint, trigger)
