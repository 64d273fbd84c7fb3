"""The live copy of the customer table and the index that follows the change topics."""

from __future__ import annotations

import json
import threading

import pytest
from pyspark.sql import functions as F

from changeloom.operators import search
from changeloom.plans import stream_jobs
from changeloom.session import fresh_path
from changeloom.sources.files import record_file_stream
from changeloom.streaming import bootstrap, index
from tests.helpers import record, records_df

ONCE = {"availableNow": True}


@pytest.mark.parametrize("chunk_rows", [40, 10**9])
def test_any_chunk_size_gives_the_current_customers(spark, sf0001, chunk_rows):
    copy = stream_jobs.customer_table_bootstrap(spark, sf0001, chunk_rows)
    state = stream_jobs.customer_current_state(spark, sf0001).drop("last_op")
    assert copy.exceptAll(state).count() == 0 and state.exceptAll(copy).count() == 0


def test_copying_resumes_after_the_last_finished_chunk(spark):
    root = fresh_path(spark, "test-copy")
    rows = spark.range(100).select(F.format_string("%03d", "id").alias("key"))
    ranges = bootstrap.plan_chunks(spark, root, lambda: rows, "key", 20)
    assert len(ranges) == 5 and ranges[0][0] is None and ranges[-1][1] is None
    assert sum(rows.where(bootstrap.in_range(F.col("key"), r)).count() for r in ranges) == 100

    def read(number, bounds):
        if number == 3 and not resumed:
            raise ConnectionError("the table can't be read")
        return rows.where(bootstrap.in_range(F.col("key"), bounds))

    resumed = False
    with pytest.raises(ConnectionError):
        bootstrap.copy_chunks(spark, root, ranges, read)
    resumed = True
    again = bootstrap.plan_chunks(spark, root, lambda: rows.limit(3), "key", 1)
    assert again == ranges and bootstrap.copy_chunks(spark, root, again, read) == 2
    assert spark.read.parquet(f"{root}/rows").count() == 100


def test_chunks_are_copied_side_by_side(spark):
    root = fresh_path(spark, "test-copy")
    rows = spark.range(100).select(F.format_string("%03d", "id").alias("key"))
    ranges = bootstrap.plan_chunks(spark, root, lambda: rows, "key", 25)
    both = threading.Barrier(2, timeout=60)  # passed only by two reads at the same time

    def read(number, bounds):
        both.wait()
        return rows.where(bootstrap.in_range(F.col("key"), bounds))

    assert bootstrap.copy_chunks(spark, root, ranges, read, at_once=2) == 4
    assert spark.read.parquet(f"{root}/rows").count() == 100


def test_index_follows_schemas_and_counts_rejects(spark):
    """Made-up messages: a column is added between two micro-batches, and one record comes twice."""
    message = lambda **row: json.dumps({"schema": {"type": "struct", "fields": [{"field": f} for f in row]}, "payload": row}).encode()
    first = [record(message(a=1), 0, topic="t"), record(None, 1, topic="t"), record(b'{"schema"', 2, topic="t")]
    second = [record(message(a=1), 0, topic="t"), record(message(a=2, tier="gold"), 3, topic="t"), record(message(a=3), 4, topic="u")]
    source, root, checkpoint = (fresh_path(spark, "test-index") for _ in range(3))
    for rows in (first, second):
        records_df(spark, rows).repartition(1).write.mode("append").parquet(source)
        query = index.index_records(record_file_stream(spark, source), ["t"], root, checkpoint, ONCE)
        query.awaitTermination()
        assert query.exception() is None
    found = {r["_id"]: json.loads(r["_source"]) for r in index.read_index(spark, root).collect()}
    assert found == {"t+0+0": {"a": 1}, "t+0+3": {"a": 2, "tier": "gold"}}
    rejects = {(r["offset"], r["reason"]) for r in index.read_rejects(spark, root).collect()}
    assert rejects == {(1, search.TOMBSTONE), (2, search.MALFORMED)}
    counts = spark.read.parquet(f"{root}/counts").orderBy("batch_id").drop("batch_id").collect()
    assert [tuple(r) for r in counts] == [("t", 1, 1, 1), ("t", 2, 0, 0)]
