"""Decoding change records: edge cases on hand-written records, and laws."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from changeloom.operators import capture, cdc, envelope
from changeloom.schemas import CHURN_TOPIC, CUSTOMER, IDENTITY, IDENTITY_TOPIC
from tests.helpers import change_value, customer, customer_rows_df, record, records_df


def _records(spark):
    a = customer("0001-AAAAA")
    b = customer("0001-AAAAA", tenure=13, gender=" female")
    rows = [
        record(change_value("c", None, a, lsn=10), 0),
        record(change_value("u", a, b, lsn=20), 1),
        record(change_value("u", a, b, lsn=20), 1),  # replayed copy
        record(change_value("d", b, None, lsn=30), 2),
        record(None, 3),  # tombstone after the delete
        record(change_value("c", None, a, lsn=40)[:57], 4),  # cut-off value, made up for the test
        record(change_value("u", b, {**b, "tenure": "14", "churn": None}, lsn=50), 5),  # text in a number
        record(change_value("u", b, {k: v for k, v in b.items() if k != "gender"}, lsn=60), 6),  # missing field
        record(b"\xff\xfe not text", 7),  # invalid UTF-8, made up for the test
    ]
    return records_df(spark, rows)


def test_history_rows(spark):
    h = cdc.change_history(_records(spark), CUSTOMER, CHURN_TOPIC)
    rows = {(r["operation"], r["ts_ms"], i): r for i, r in enumerate(h.orderBy("previous_data", "tenure").collect())}
    assert h.count() == 6  # replay kept; tombstone, cut-off and invalid bytes give no row
    assert h.columns == cdc.history_schema_names(CUSTOMER)
    ops = sorted(r["operation"] for r in rows.values())
    assert ops == ["c", "d", "u", "u", "u", "u"]
    delete = h.where("operation = 'd'").first()
    assert delete["customerID"] == "0001-AAAAA" and delete["tenure"] is None and delete["gender"] is None
    assert json.loads(delete["previous_data"])["tenure"] == 13
    text_in_number = h.where(F.col("previous_data").isNotNull() & F.col("tenure").isNull() & (F.col("operation") == "u")).first()
    assert text_in_number["Churn"] is None and text_in_number["gender"] == " female"  # values as given
    missing = h.where((F.col("operation") == "u") & F.col("gender").isNull() & F.col("tenure").isNotNull()).count()
    assert missing == 1
    insert = h.where("operation = 'c'").first()
    assert insert["previous_data"] is None and insert["tenure"] == 12


def test_malformed_split_reports_and_keeps_going(spark):
    status = {r["offset"]: (r["status"], r["reason"]) for r in cdc.classify_records(_records(spark)).collect()}
    assert status[3] == ("tombstone", None)
    assert status[4][0] == "malformed" and status[7][0] == "malformed"
    assert status[0] == ("ok", None)


def test_only_one_strict_json_document_counts(spark):
    a = customer("0001-AAAAA")
    good = change_value("c", None, a, lsn=1)
    # deliberately corrupted values, made up for the test
    bad = [good.replace(b"DSL", b"D\xffL"), good + b" rest", good + b"," + good, good.replace(b'"', b"'"), b"[]", b"", b"5", b'{"payload":3}']
    records = records_df(spark, [record(v, i) for i, v in enumerate([*bad, good])])
    status = {r["offset"]: r["status"] for r in cdc.classify_records(records).collect()}
    assert status == {**{i: "malformed" for i in range(len(bad))}, len(bad): "ok"}
    assert cdc.change_history(records, CUSTOMER, CHURN_TOPIC).count() == 1


def test_values_of_the_wrong_kind_are_null(spark):
    odd = customer("0001-AAAAA", gender=5, partner=True, contract={"x": 1}, tenure="12", churn="null", dependents="5")
    row = cdc.change_history(records_df(spark, [record(change_value("c", None, odd, lsn=1), 0)]), CUSTOMER, CHURN_TOPIC).first()
    assert [row[c] for c in ("gender", "Partner", "Contract", "tenure")] == [None] * 4
    assert (row["Churn"], row["Dependents"], row["MonthlyCharges"]) == ("null", "5", 50)


def test_fields_of_many_schema_versions_are_joined(spark):
    def version(i: int) -> bytes:
        fields = [{"type": "string", "field": "customerid"}, {"type": "int32" if i % 2 else "string", "field": "mixed"},
                  {"type": "int32", "field": f"extra{i % 3}"}]
        value = {"schema": {"fields": [{"field": "after", "fields": fields}]},
                 "payload": {"op": "c", "after": {"customerid": "x", "mixed": i, f"extra{i % 3}": i}, "source": {"lsn": i}}}
        return json.dumps(value).encode()

    rows = envelope.decode_envelopes(records_df(spark, [record(version(i), i) for i in range(6)]))
    assert rows.columns[-5:] == ["customerid", "mixed", "extra0", "extra1", "extra2"]
    assert {r["offset"]: (r["mixed"], r["extra1"]) for r in rows.collect()}[4] == ("4", 4)


def test_record_text_replaces_bad_bytes(spark):
    texts = {r["offset"]: r["value"] for r in cdc.record_text(_records(spark)).collect()}
    assert "�" in texts[7] and texts[3] is None


def test_dedup_twice_is_once(spark):
    recs = _records(spark)
    once = cdc.dedup_records(recs)
    twice = cdc.dedup_records(once)
    assert once.count() == 8 and sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_latest_per_key_delete_removes(spark):
    latest = cdc.latest_per_key(_records(spark), CUSTOMER, CHURN_TOPIC).collect()
    assert len(latest) == 1 and latest[0]["last_lsn"] == 60
    a = customer("0002-BBBBB")
    recs = records_df(spark, [record(change_value("c", None, a, lsn=1), 0), record(change_value("d", a, None, lsn=2), 1)])
    assert cdc.current_state(cdc.latest_per_key(recs, CUSTOMER, CHURN_TOPIC)).count() == 0


def test_identity_history_types(spark):
    person = {"id": 7, "login_date": 19999, "first_name": " Zoë", "last_name": "Ng", "address": None, "active": True}
    recs = records_df(spark, [
        record(change_value("c", None, person, lsn=1, table="person_identity"), 0, topic=IDENTITY_TOPIC, key='{"id":7}'),
        record(change_value("d", person, None, lsn=2, table="person_identity"), 1, topic=IDENTITY_TOPIC, key='{"id":7}'),
    ])
    rows = cdc.change_history(recs, IDENTITY, IDENTITY_TOPIC).orderBy("ts_ms", "operation").collect()
    created = [r for r in rows if r["operation"] == "c"][0]
    assert str(created["login_date"]) == "2024-10-03" and created["active"] is True and created["first_name"] == " Zoë"
    deleted = [r for r in rows if r["operation"] == "d"][0]
    assert deleted["id"] == 7 and deleted["login_date"] is None


def _versions(spark):
    old = customer_rows_df(spark, [customer("1"), customer("2"), customer("3", churn=None)])
    new = customer_rows_df(spark, [customer("2", churn="yes"), customer("3", churn=None), customer("4")])
    return old, new


def test_capture_events_and_law(spark):
    old, new = _versions(spark)
    events = capture.capture_events(old, new, CUSTOMER)
    ops = {r["customerID"]: r["op"] for r in events.collect()}
    assert ops == {"1": "d", "2": "u", "4": "c"}  # key 3 is identical (null-safe) and gives no event
    rebuilt = capture.apply_events(old, events, CUSTOMER)
    assert sorted(map(repr, rebuilt.collect())) == sorted(map(repr, new.collect()))


def test_encode_then_decode_gives_events(spark):
    old, new = _versions(spark)
    events = capture.capture_events(old, new, CUSTOMER)
    messages = capture.encode_changes(events, CUSTOMER, "cdcsrv", ts_ms=5)
    back = capture.decode_own_changes(messages, CUSTOMER)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, events.select("customerID", "op", "before", "after").collect()))
    value = json.loads(messages.where("customerID = '1'").first()["value"])
    assert value["payload"]["after"] is None and value["payload"]["before"]["churn"] == "No"
    assert json.loads(messages.first()["key"]) == {"customerid": messages.first()["customerID"]}


def test_snapshot_events_one_last(spark):
    _, new = _versions(spark)
    snaps = capture.snapshot_events(new, CUSTOMER).collect()
    assert sorted(r["snapshot"] for r in snaps) == ["last", "true", "true"]
    assert all(json.loads(r["after"])["customerid"] == r["customerID"] for r in snaps)


def test_envelope_round_trip(spark):
    h = cdc.change_history(_records(spark), CUSTOMER, CHURN_TOPIC)
    wrapped = envelope.encode_rows(h, "person_churn_history_captured")
    first = json.loads(wrapped.first()["value"])
    assert first["schema"]["name"] == "person_churn_history_captured"
    assert [f["field"] for f in first["schema"]["fields"]] == h.columns
    assert all(v is not None for v in first["payload"].values())  # nulls are left out
    decoded = wrapped.select(F.from_json(F.get_json_object("value", "$.payload"), h.schema).alias("r")).select("r.*")
    same = decoded.withColumn("recorded_ts", F.col("recorded_ts").cast("timestamp"))
    assert sorted(map(tuple, same.collect()), key=repr) == sorted(map(tuple, h.collect()), key=repr)


def test_envelope_decode_unions_schemas(spark):
    a = customer("0003-CCCCC")
    with_tier = change_value("u", a, {**a, "loyaltytier": "gold"}, lsn=2)
    doc = json.loads(with_tier)
    doc["schema"]["fields"][0]["fields"].append({"type": "string", "field": "loyaltytier"})
    recs = records_df(spark, [record(change_value("c", None, a, lsn=1), 0), record(json.dumps(doc).encode(), 1)])
    out = envelope.decode_envelopes(recs)
    assert out.columns[-1] == "loyaltytier"
    assert sorted((r["offset"], r["loyaltytier"]) for r in out.collect()) == [(0, None), (1, "gold")]


def test_values_that_are_not_strict_json_are_malformed(spark):
    # Deliberately damaged values, made up for the test.
    good = change_value("c", None, customer("0001-AAAAA"), lsn=10)
    good = good if isinstance(good, bytes) else good.encode()
    bad_byte = good.replace(b"0001-AAAAA", b"0001-\xffAAAA")
    records = records_df(spark, [record(bad_byte, 0), record(b"{'payload': {'op': 'c'}}", 1), record(good, 2)])
    status = {r["offset"]: r["status"] for r in cdc.classify_records(records).collect()}
    assert status == {0: "malformed", 1: "malformed", 2: "ok"}
    assert cdc.change_history(records, CUSTOMER, CHURN_TOPIC).count() == 1
