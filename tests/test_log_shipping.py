"""Log shipping as a stream gives the batch job's events, wherever the lines are cut into micro-batches."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from changeloom.operators import logs as batch_logs
from changeloom.plans.stream_jobs import LINE_SCHEMA
from changeloom.session import fresh_path
from changeloom.streaming import logs

ONCE = {"availableNow": True}


def _lines(n: int, seed: int) -> list[tuple]:
    """Made-up files in which pieces of stdout and stderr lines lie between each other, and some lines are no entries."""
    draw, rows = random.Random(seed), []
    for file in range(4):
        path = f"/var/log/containers/p{file}_ns_c-{file}.log"
        for line_no in range(1, n):
            stream, part, text = draw.choice(["stdout", "stderr"]), draw.random() < 0.5, draw.choice(["é", "", "two words ", "x\\"])
            time = f"2026-04-0{draw.randint(6, 8)}T00:00:{line_no % 60:02}.123456789Z"
            line = json.dumps({"log": text + "\n" * (not part), "stream": stream, "time": time}, ensure_ascii=False)
            if file % 2:
                line = f"{time} {stream} {'P' if part else 'F'} {text}"
            rows.append((f"h{file}", path, line_no, draw.choice([line] * 9 + ["", line[:12]])))
    return rows


def _ship(spark, batches: list[list[tuple]]):
    """Run the job anew for each batch of lines, as after a restart."""
    source, out, checkpoint = (fresh_path(spark, "test-logs") for _ in range(3))
    for rows in batches:
        spark.createDataFrame(rows, LINE_SCHEMA).repartition(1).write.mode("append").parquet(source)
        query = logs.ship_logs(spark.readStream.schema(LINE_SCHEMA).parquet(source), out, checkpoint, ONCE)
        query.awaitTermination()
        assert query.exception() is None
    return spark.read.parquet(out).drop("batch_id")


def test_pieces_of_two_streams_stay_apart(spark):
    path = "/var/log/containers/a_ns_c-1.log"
    lines = [("h", path, i + 1, f"2026-04-06T00:00:0{i}Z {rest}") for i, rest in enumerate(
        ["stdout P out-1 ", "stderr F error", "stdout F out-2", "stderr P never finished"])]
    expected = {("stdout", "out-1 out-2", 0), ("stderr", "error", len(lines[0][3]) + 1)}
    found = batch_logs.log_events(spark.createDataFrame(lines, LINE_SCHEMA), block=2)
    assert {(r.stream, r.message, r.log_offset) for r in found.collect()} == expected
    shipped = _ship(spark, [lines[:1], lines[1:2], lines[2:]])
    assert {(r.stream, r.message, r.log_offset) for r in shipped.collect()} == expected


def test_any_cut_gives_the_events_of_the_batch(spark):
    rows = _lines(120, 1)
    batch = batch_logs.log_events(spark.createDataFrame(rows, LINE_SCHEMA), block=16)
    batch = batch.select("log_file_path", "log_offset", "host", F.col("ts").alias("event_ts"), "stream", "message",
                         batch_logs.daily_index(F.col("ts")).alias("_index"))
    expected = sorted(map(tuple, batch.collect()))
    assert len(expected) > 150
    for cuts in ((120,), (1, 30, 31, 90, 120)):
        batches = [[r for r in rows if a < r[2] <= b] for a, b in zip((0, *cuts), cuts)]
        assert sorted(map(tuple, _ship(spark, batches).collect())) == expected
