"""Log events from container log lines, and the document searches."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from changeloom.operators import envelope, logs, search
from tests.helpers import record, records_df

# Made-up log lines for the test: JSON form with a line split in three parts,
# plain form with a partial entry, a line cut off mid-write and an empty line.
LINES = [
    ("h1", "/var/log/containers/a_ns_c-1.log", 1, '{"log":"first line\\n","stream":"stdout","time":"2026-04-06T00:00:01.5Z"}'),
    ("h1", "/var/log/containers/a_ns_c-1.log", 2, '{"log":"long ","stream":"stderr","time":"2026-04-06T00:00:02Z"}'),
    ("h1", "/var/log/containers/a_ns_c-1.log", 3, '{"log":"mid ","stream":"stderr","time":"2026-04-06T00:00:02.1Z"}'),
    ("h1", "/var/log/containers/a_ns_c-1.log", 4, '{"log":"end Timed out\\n","stream":"stderr","time":"2026-04-06T00:00:02.2Z"}'),
    ("h1", "/var/log/containers/a_ns_c-1.log", 5, '{"log":"cut'),
    ("h2", "/var/log/containers/b_ns_c-2.log", 1, "2026-04-07T10:00:00.000000001Z stdout P héllo "),
    ("h2", "/var/log/containers/b_ns_c-2.log", 2, "2026-04-07T10:00:00.5Z stdout F wörld"),
    ("h2", "/var/log/containers/b_ns_c-2.log", 3, "2026-04-07T10:00:01Z stderr F untimed"),
    ("h2", "/var/log/containers/b_ns_c-2.log", 4, ""),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "host string, path string, line_no long, line string")


def test_events_join_partial_lines_and_count_bytes(spark):
    ev = {(r["log_file_path"][-7:], r["log_offset"]): r for r in logs.log_events(_lines(spark), block=2).collect()}
    assert len(ev) == 4
    first_len = len(LINES[0][3].encode()) + 1
    joined = ev[("c-1.log", first_len)]
    assert joined["message"] == "long mid end Timed out" and joined["stream"] == "stderr" and joined["line_no"] == 2
    plain = ev[("c-2.log", 0)]
    assert plain["message"] == "héllo wörld" and str(plain["ts"]).startswith("2026-04-07 10:00:00")
    third = ev[("c-2.log", len(LINES[5][3].encode()) + len(LINES[6][3].encode()) + 2)]
    assert third["message"] == "untimed"


def test_block_size_does_not_change_events(spark):
    a = logs.log_events(_lines(spark), block=1)
    b = logs.log_events(_lines(spark), block=1000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_documents_and_search(spark):
    docs = logs.log_documents(logs.log_events(_lines(spark)))
    src = json.loads(docs.where(F.col("_id").endswith("+0")).orderBy("_id").first()["_source"])
    assert src["input"] == {"type": "container"} and src["log"]["offset"] == 0 and src["@timestamp"].endswith("Z")
    assert sorted(r["_index"] for r in docs.collect())[0] == "container-logs-2026.04.06"
    hits = search.search_word(docs, "container-logs-*", "timed", 10).collect()
    assert [h["message"] for h in hits] == ["long mid end Timed out"]  # 'untimed' is another token
    assert hits[0]["total"] == 1 and hits[0]["relation"] == "eq"


def test_forward_is_round_robin(spark):
    events = logs.log_events(_lines(spark)).repartition(3)
    out = logs.forward_events(events, "container-logs", 3)
    counts = [r["count"] for r in out.groupBy("partition").count().collect()]
    assert sum(counts) == 4 and max(counts) - min(counts) <= 1


def test_preview_caps_total(spark):
    docs = spark.range(12005).select(F.lit("cdcsrv.public.t").alias("_index"), F.format_string("id%05d", "id").alias("_id"),
                                     F.lit("{}").alias("_source"))
    out = search.preview(docs, "cdcsrv.public.*", 10).collect()
    assert len(out) == 10 and out[0]["_id"] == "id00000" and out[0]["total"] == 10000 and out[0]["relation"] == "gte"
    assert search.preview(docs, "other-*", 10).count() == 0


def test_texts_are_utc_in_any_session_zone(spark):
    texts = ["2026-04-06T02:30:00.5Z", "2026-11-01T05:30:00Z", "2026-11-01T06:30:00.000001Z"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_timestamp("t").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # one hour occurs twice on 2026-11-01
    try:
        docs = logs.log_documents(logs.log_events(_lines(spark))).collect()
        values = [json.loads(r["value"])["payload"]["t"] for r in envelope.encode_rows(times, "times").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(values) == ["2026-04-06 02:30:00.5", "2026-11-01 05:30:00", "2026-11-01 06:30:00.000001"]
    assert {r["_index"] for r in docs} == {"container-logs-2026.04.06", "container-logs-2026.04.07"}
    assert "2026-04-06T00:00:01.500000Z" in {json.loads(r["_source"])["@timestamp"] for r in docs}


def test_records_become_documents_or_rejects(spark):
    """Made-up broker values: one good message, sent twice, and every way to be rejected."""
    good = b'{"schema":{"type":"struct"},"payload":{"a":1}}'
    values = [good, None, good + b" more", good.replace(b'"', b"'"), b'{"schema":{},"payload":5}', b'{"payload":{}}',
              b"[1]", b"", b'{"schema":{},"payload":{"a":"\xff"}}']
    rows = [record(v, i, topic="t") for i, v in enumerate(values)]
    found = search.record_documents(records_df(spark, rows + rows[:1]))
    assert [tuple(r) for r in search.documents(found).collect()] == [("t", "t+0+0", '{"a":1}')]
    reasons = {r["offset"]: r["reason"] for r in search.rejects(found).collect()}
    assert sorted(reasons) == list(range(1, len(values))) and reasons[1] == "tombstone"
