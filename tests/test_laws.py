"""Queries without result SQL, checked against brute force or an exact round trip."""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.sql import functions as F

from changeloom.operators import cdc
from changeloom.plans import churn_jobs, metric_jobs
from changeloom.sources.files import table

PAIR = re.compile(r'([A-Za-z_][A-Za-z0-9_]*)="((?:[^"\\]|\\.)*)"')


def _parse(text: str) -> dict:
    return {k: v.replace('\\"', '"') for k, v in PAIR.findall(text)}


def _render(labels: dict) -> str:
    return ",".join(f'{k}="{v}"' for k, v in sorted(labels.items()))


def _brute_pod_relabel(name: str, labels: dict) -> dict:
    if not re.fullmatch(r".*(kafka-resources-metrics/0|bridge-metrics/0)", labels.get("job", "")):
        return labels
    out = dict(labels)
    for k, v in labels.items():
        m = re.fullmatch(r"__meta_kubernetes_pod_label_(strimzi_io_.+)", k)
        if m:
            out[m.group(1)] = v
    for target, source in metric_jobs.POD_LABEL_SET:
        out[target] = labels.get(source, "")
    return {k: v for k, v in out.items() if not k.startswith("__")}


def _row(name, text, ts, value):
    return (name, text, ts, "NaN" if value != value else value)


def test_relabel_rules_match_brute_force(spark, sf001):
    raw = table(spark, sf001, "metric_samples").collect()
    got = {}
    for name in ("label_replace", "label_map", "pod_relabel"):
        got[name] = sorted(_row(r["name"], r["labels_text"], r["ts"], r["value"]) for r in getattr(metric_jobs, name)(spark, sf001).collect())
    want_replace, want_map, want_pod = [], [], []
    for r in raw:
        labels = _parse(r["labels"])
        replaced = dict(labels)
        m = re.fullmatch(r"POD;container_(network).*", f'{labels.get("container", "")};{r["name"]}')
        if m:
            replaced["container"] = m.group(1)
        mapped = dict(labels)
        for k, v in labels.items():
            mm = re.fullmatch(r"__meta_kubernetes_pod_label_(strimzi_io_.+)", k)
            if mm:
                mapped[mm.group(1)] = v
        want_replace.append(_row(r["name"], _render(replaced), r["ts"], r["value"]))
        want_map.append(_row(r["name"], _render(mapped), r["ts"], r["value"]))
        want_pod.append(_row(r["name"], _render(_brute_pod_relabel(r["name"], labels)), r["ts"], r["value"]))
    assert got["label_replace"] == sorted(want_replace)
    assert got["label_map"] == sorted(want_map)
    assert got["pod_relabel"] == sorted(want_pod)


def test_latency_quantiles_within_rank_error(spark, sf001):
    from changeloom.plans import change_jobs

    approx = {(r["topic"], r["hour"]): r for r in change_jobs.capture_latency_quantiles(spark, sf001).collect()}
    exact = cdc.capture_latency(table(spark, sf001, "change_records")).where(F.col("delivery_ms").isNotNull())
    groups: dict = {}
    for r in exact.withColumn("hour", F.date_trunc("hour", "timestamp")).collect():
        groups.setdefault((r["topic"], r["hour"]), []).append(r["delivery_ms"])
    assert set(groups) == set(approx)
    for key, values in groups.items():
        values = np.sort(np.array(values))
        n = len(values)
        row = approx[key]
        assert row["changes"] == n and row["max_ms"] == values[-1]
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            lo, hi = np.searchsorted(values, row[col], "left"), np.searchsorted(values, row[col], "right")
            allowed = max(1, 0.01 * n)
            assert lo - allowed <= q * n <= hi + allowed, (key, col)


def test_published_messages_decode_to_their_rows(spark, sf001):
    from pyspark.sql import types as T

    frame = churn_jobs.topic_publish(spark, sf001)
    scored = churn_jobs.score_changes_batch(spark, sf001)
    first = json.loads(frame.first()["value"].decode())
    kinds = {"string": T.StringType(), "int32": T.IntegerType(), "int64": T.LongType(), "float": T.FloatType()}
    schema = T.StructType([T.StructField(f["field"], kinds[f["type"]]) for f in first["schema"]["fields"]])
    assert [f.name for f in schema.fields] == scored.columns
    decoded = frame.select(F.from_json(F.get_json_object(F.col("value").cast("string"), "$.payload"), schema).alias("r")).select("r.*")
    decoded = decoded.withColumn("recorded_ts", F.col("recorded_ts").cast("timestamp"))
    assert frame.where(F.col("key").isNotNull()).count() == 0
    assert decoded.exceptAll(scored).count() == 0 and scored.exceptAll(decoded).count() == 0
    assert scored.where(F.col("ProbabilityYes").isNull() & F.col("Prediction").isNotNull()).count() == 0
