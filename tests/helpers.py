"""Builders for small hand-written inputs: change records, customer rows, samples."""

from __future__ import annotations

import datetime as dt
import json

from changeloom.schemas import CHURN_TOPIC, CUSTOMER, TRANSPORT_SCHEMA

T0 = dt.datetime(2026, 4, 6, 0, 0, 0)


def customer(cid: str, **over) -> dict:
    """A made-up customer row (wire form, lower-case names)."""
    row = {
        "customerid": cid, "gender": "Female", "seniorcitizen": 0, "partner": "Yes", "dependents": "No",
        "tenure": 12, "phoneservice": "Yes", "multiplelines": "No", "internetservice": "DSL",
        "onlinesecurity": "No", "onlinebackup": "Yes", "deviceprotection": "No", "techsupport": "No",
        "streamingtv": "No", "streamingmovies": "No", "contract": "Month-to-month", "paperlessbilling": "Yes",
        "paymentmethod": "Electronic check", "monthlycharges": 50, "totalcharges": 600, "churn": "No",
    }
    row.update(over)
    return row


def change_value(op: str, before: dict | None, after: dict | None, lsn: int, ts_ms: int = 1775433602000,
                 table: str = "person_churn_history", extra_payload: dict | None = None) -> bytes:
    """A change message value with a (short) schema part and a payload."""
    payload = {
        "before": before, "after": after,
        "source": {"version": "x", "connector": "postgresql", "name": "cdcsrv", "ts_ms": ts_ms - 50,
                   "snapshot": "true" if op == "r" else "false", "db": "crm", "sequence": None,
                   "schema": "public", "table": table, "txId": 1, "lsn": lsn, "xmin": None},
        "op": op, "ts_ms": ts_ms, "transaction": None,
    }
    if extra_payload:
        payload.update(extra_payload)
    schema = {"type": "struct", "fields": [{"type": "struct", "field": "after", "fields": [
        {"type": "string", "field": "customerid"}, {"type": "int32", "field": "tenure"}]}]}
    return json.dumps({"schema": schema, "payload": payload}).encode("utf-8")


def record(value: bytes | None, offset: int, partition: int = 0, key: str = '{"customerid":"x"}',
           topic: str = CHURN_TOPIC, seconds: float = 0.0) -> tuple:
    return (key.encode(), value, topic, partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def records_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, TRANSPORT_SCHEMA)


def customer_rows_df(spark, rows: list[dict]):
    """Customer rows in output letter case from wire-form dicts."""
    names = CUSTOMER.names
    data = [tuple(r.get(n.lower()) for n in names) for r in rows]
    schema = ", ".join(f"`{n}` {t}" for n, t in CUSTOMER.columns)
    return spark.createDataFrame(data, schema)


def sample(name: str, labels: dict, seconds: float, value: float) -> tuple:
    text = ",".join(f'{k}="{v}"' for k, v in sorted(labels.items()))
    return (name, text, T0 + dt.timedelta(seconds=seconds), value)


def samples_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "name string, labels string, ts timestamp, value double")
