"""Streaming jobs: stream output equals the batch job, restarts add nothing, state merges are idempotent."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from changeloom.operators import cdc, metrics, rules
from changeloom.plans import churn_jobs, stream_jobs
from changeloom.schemas import CHURN_TOPIC, CUSTOMER, TRANSPORT_SCHEMA
from changeloom.session import fresh_path
from changeloom.sources.files import parquet_stream, record_file_stream, table, table_stream
from changeloom.streaming import changes
from changeloom.streaming.alerts import stream_hits, stream_states
from tests.helpers import change_value, customer, record, records_df, sample, samples_df

ONCE = {"availableNow": True}


def _split_input(spark, folder: str) -> str:
    """The change records copied into several files, so a stream sees several micro-batches."""
    path = fresh_path(spark, "test-stream-input")
    table(spark, folder, "change_records").repartition(4, "offset").write.parquet(path)
    return path


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_history_stream_equals_batch_and_restart_adds_nothing(spark, sf001):
    src = _split_input(spark, sf001)
    out, ck = fresh_path(spark, "test-history"), fresh_path(spark, "test-ck")
    _run(changes.stream_history(record_file_stream(spark, src, 1), CUSTOMER, CHURN_TOPIC, out, ck, ONCE))
    streamed = spark.read.parquet(out)
    assert streamed.select("batch_id").distinct().count() == 4
    batch = cdc.change_history(table(spark, sf001, "change_records"), CUSTOMER, CHURN_TOPIC)
    got = streamed.drop("batch_id")
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    _run(changes.stream_history(record_file_stream(spark, src, 1), CUSTOMER, CHURN_TOPIC, out, ck, ONCE))
    assert spark.read.parquet(out).count() == batch.count()


def test_small_files_of_a_table_share_a_micro_batch(spark, tmp_path):
    rows = [record(change_value("c", None, customer(str(n)), n), n) for n in range(12)]
    records_df(spark, rows).repartitionByRange(3, "offset").write.parquet(str(tmp_path / "change_records.parquet"))
    for max_bytes, batches in ((1 << 20, 1), (1, 3)):
        stream = parquet_stream(spark, str(tmp_path), "change_records", TRANSPORT_SCHEMA, max_bytes)
        out, ck = fresh_path(spark, "test-history"), fresh_path(spark, "test-ck")
        _run(changes.stream_history(stream, CUSTOMER, CHURN_TOPIC, out, ck, ONCE))
        got = spark.read.parquet(out)
        assert got.count() == 12 and got.select("batch_id").distinct().count() == batches


def test_fields_added_while_the_stream_runs_arrive(spark):
    """Each file is a micro-batch whose messages declare other fields; `mixed` changes its type."""
    def message(lsn: int, fields: dict[str, str], after: dict | None) -> bytes:
        declared = [{"type": kind, "field": name} for name, kind in fields.items()]
        return json.dumps({"schema": {"fields": [{"field": "after", "fields": declared}]},
                           "payload": {"op": "c" if after else "d", "after": after, "source": {"lsn": lsn}}}).encode()

    src, out, ck = (fresh_path(spark, f"test-{kind}") for kind in ("messages", "decoded", "ck"))
    first = {"customerid": "string", "mixed": "int32"}
    batches = [[(first, {"customerid": "a", "mixed": 1})], [(first, None)], [],
               [({**first, "mixed": "string", "tier": "string"}, {"customerid": "b", "mixed": "x", "tier": "gold"})]]
    for n, batch in enumerate(batches):
        rows = [record(message(n, *m), n) for m in batch] or [record(None, n), record(b"5", 10 + n)]
        records_df(spark, rows).coalesce(1).write.mode("append").parquet(src)
        _run(changes.stream_decoded(record_file_stream(spark, src, 1), CHURN_TOPIC, out, ck, ONCE))
    got = changes.read_decoded(spark, out)
    assert got.columns[-3:] == ["customerid", "mixed", "tier"]
    assert sorted((r["offset"], r["op"], r["customerid"], r["mixed"], r["tier"]) for r in got.collect()) == [
        (0, "c", "a", "1", None), (1, "d", None, None, None), (3, "c", "b", "x", "gold")]


def test_scored_stream_equals_batch(spark, sf001):
    src = _split_input(spark, sf001)
    model = churn_jobs.saved_model(spark, sf001)
    out, topic, ck = fresh_path(spark, "test-scored"), fresh_path(spark, "test-topic"), fresh_path(spark, "test-ck")
    _run(changes.stream_scores(record_file_stream(spark, src, 2), model, CUSTOMER, CHURN_TOPIC, out, ck,
                               changes.topic_files(topic), ONCE))
    streamed = spark.read.parquet(out).drop("batch_id")
    batch = churn_jobs.score_changes_batch(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert spark.read.parquet(topic).count() == batch.count()
    sums = streamed.where(F.col("ProbabilityYes").isNotNull()).select(
        F.max(F.abs(F.col("ProbabilityYes") + F.col("ProbabilityNo") - 1)).alias("m")).first()["m"]
    assert sums < 1e-6


def test_scored_messages_are_made_from_the_written_rows(spark, sf0001):
    """So that a micro-batch is neither scored twice nor held in memory between its two writes."""
    model = churn_jobs.saved_model(spark, sf0001)
    out, ck, read = fresh_path(spark, "test-scored"), fresh_path(spark, "test-ck"), []

    def publish(frame, batch_id: int) -> None:
        read.extend((changes.batch_folder(out, batch_id), path) for path in frame.inputFiles())

    _run(changes.stream_scores(table_stream(spark, sf0001, "change_records"), model, CUSTOMER, CHURN_TOPIC, out, ck, publish, ONCE))
    assert read and all(folder in unquote(path) for folder, path in read)


def test_state_stream_equals_batch_fold_replay_and_compaction(spark, sf001):
    src = _split_input(spark, sf001)
    root, ck = fresh_path(spark, "test-state"), fresh_path(spark, "test-ck")
    _run(changes.stream_state(record_file_stream(spark, src, 1), CUSTOMER, CHURN_TOPIC, root, ck, ONCE))
    state = changes.read_state(spark, root, CUSTOMER)
    batch = cdc.latest_per_key(table(spark, sf001, "change_records"), CUSTOMER, CHURN_TOPIC)
    assert state.exceptAll(batch).count() == 0 and batch.exceptAll(state).count() == 0
    # merging changes that are already there, under another batch id, leaves the table unchanged
    changes.write_batch(batch, root, 1000)
    again = changes.read_state(spark, root, CUSTOMER)
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0
    compact = fresh_path(spark, "test-state")
    changes.compact_state(spark, root, compact, CUSTOMER)
    folded = changes.read_state(spark, compact, CUSTOMER)
    assert folded.exceptAll(batch).count() == 0 and batch.exceptAll(folded).count() == 0


def test_dedup_stream_matches_batch(spark, sf001):
    src = _split_input(spark, sf001)
    out, ck = fresh_path(spark, "test-dedup"), fresh_path(spark, "test-ck")
    _run(changes.stream_dedup(record_file_stream(spark, src, 4), out, ck, trigger=ONCE))
    got = spark.read.parquet(out).drop("batch_id")
    batch = cdc.dedup_records(table(spark, sf001, "change_records"))
    assert got.count() == batch.count()


def test_stream_alerts_equal_batch_up_to_the_last_closed_instant(spark, sf001):
    src = fresh_path(spark, "test-samples")
    samples = table(spark, sf001, "metric_samples").where(F.col("name").isin(list(rules.RULE_METRICS)))
    bounds = samples.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    span = (bounds["hi"] - bounds["lo"]) / 3
    for i in range(3):  # one file per third of the time range, written in time order as a stream delivers them
        lo, hi = bounds["lo"] + span * i, bounds["lo"] + span * (i + 1)
        part = samples.where((F.col("ts") >= lo) & ((F.col("ts") < hi) if i < 2 else F.lit(True)))
        part.coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(samples.schema).option("maxFilesPerTrigger", 1).parquet(src)
    start = datetime(2026, 4, 6, tzinfo=timezone.utc)
    root, ck = fresh_path(spark, "test-alerts"), fresh_path(spark, "test-ck")
    _run(stream_hits(stream, root, ck, start, trigger=ONCE))
    marks = spark.read.parquet(f"{root}/hits/kind=mark")
    assert marks.select("k").distinct().count() > 2  # runs are carried from one micro-batch to the next
    last_k = marks.agg(F.max("k")).first()[0]
    states_ck = fresh_path(spark, "test-ck")
    _run(stream_states(spark, root, states_ck, start, trigger=ONCE))
    grid = metrics.Grid(start, 30, None)
    grid = metrics.Grid(start, 30, grid.ts(F.lit(last_k)))
    ctx = rules.Context(spark, None, grid, instants=rules.summaries(samples, grid))
    columns = ["rule", "series", "eval_ts", "state", "active_since", "value", "description"]
    batch = rules.evaluate(rules.RULES, ctx).select(*columns)
    streamed = spark.read.parquet(f"{root}/states").select(*columns)
    assert streamed.select("rule").distinct().count() > 15
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_alerts_take_samples_of_any_file_in_the_order_of_their_times(spark, tmp_path):
    """Made-up samples over 100 minutes; the file written last holds the earliest ones."""
    for pod, minutes in (("late", range(60, 100)), ("early", range(40))):
        rows = [sample("zookeeper_avgrequestlatency", {"kubernetes_pod_name": pod}, 60 * m, 20.0) for m in minutes]
        samples_df(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "metric_samples.parquet"))
    states = stream_jobs.stream_alerts(spark, str(tmp_path), replay_rows=40).where("rule = 'AvgRequestLatency'")
    found = {r["series"]: r["n"] for r in states.where("state = 'firing'").groupBy("series").agg(F.count("*").alias("n")).collect()}
    early, late = (next(n for s, n in found.items() if pod in s) for pod in ("early", "late"))
    assert early == 87  # every half minute from 0:30 to 43:30
    assert late > 50  # the last instants stay open


def test_a_failed_state_read_is_not_an_empty_table(spark, tmp_path):
    assert changes.read_state(spark, str(tmp_path / "none"), CUSTOMER) is None
    batch = tmp_path / "state" / "batch_id=0"
    batch.mkdir(parents=True)
    (batch / "part-0.parquet").write_bytes(b"damaged, made up for the test")
    with pytest.raises(Exception):
        changes.read_state(spark, str(tmp_path / "state"), CUSTOMER)
