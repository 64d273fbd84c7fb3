"""Forecasts and reports that combine jobs: volumes, logs before alerts, churn outcomes and revenue at risk."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from changeloom.operators import history, logs, metrics
from changeloom.plans import churn, churn_jobs
from changeloom.schemas import CHURN_TOPIC, CUSTOMER
from tests.helpers import T0, change_value, customer, record, records_df, sample, samples_df

NAN = float("nan")


def test_volumes_are_forecast_from_their_last_hour(spark):
    falling = [(t, 9e9 - 2e5 * t + 1e7 * (t % 7)) for t in range(0, 7200, 300)]
    rows = [sample("free", {"v": "a"}, t, x) for t, x in falling] * 2 + [sample("free", {"v": "a"}, 9000, NAN)]
    rows += [sample("free", {"v": "b"}, t, 5e9 + t) for t in (0, 60)] + [sample("free", {"v": "c"}, 0, 1.0), sample("free", {"v": "c"}, 3600, 2.0)]
    found = {r.series: r for r in metrics.fill_forecast(samples_df(spark, rows)).collect()}
    assert set(found) == {'free{v="a"}', 'free{v="b"}'}  # c has one sample in its last hour
    last = [(t / 3600, x) for t, x in falling if t > 6900 - 3600]
    slope = np.polyfit(*zip(*last), 1)[0]
    a, b = found['free{v="a"}'], found['free{v="b"}']
    assert a.bytes_per_hour == pytest.approx(slope) and a.hours_left == pytest.approx(-falling[-1][1] / slope)
    assert a.latest_ts == T0 + dt.timedelta(seconds=6900) and b.bytes_per_hour == pytest.approx(3600) and b.hours_left is None


def test_logs_before_an_alert_are_those_of_its_pod(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    fired = spark.createDataFrame([
        ("r", "s1", '__meta_kubernetes_namespace="ns",__meta_kubernetes_pod_name="p"', at(20)),
        ("r", "s2", 'kubernetes_pod_name="p",namespace="other"', at(20)), ("r", "s3", 'x="1"', at(20))],
        "rule string, series string, labels string, fired_at timestamp")
    files = ["/var/log/containers/p_ns_c-1.log", "/var/log/containers/p_other_c-2.log", "/var/log/containers/pp_ns_c-3.log"]
    events = spark.createDataFrame([(f, m, at(m), "stdout", str(m)) for f in files for m in (0, 5, 6, 14, 15, 20, 21)],
                                   "log_file_path string, log_offset long, ts timestamp, stream string, message string")
    found = {(r.series, r.log_file_path, r.log_offset) for r in logs.before_alerts(fired, events).collect()}
    assert found == {(s, f, m) for s, f in (("s1", files[0]), ("s2", files[1])) for m in (6, 14, 15, 20)}


def test_churn_outcomes_and_revenue_count_each_customer_once(spark, sf0001):
    """Made-up customers: stays, churns later, churned from the start, deleted after churning, and one without charges."""
    steps = [("a", "c", {}), ("b", "c", {}), ("b", "u", {"churn": " YES"}), ("c", "c", {"churn": "Yes"}), ("d", "c", {}),
             ("d", "u", {"churn": "yes"}), ("d", "d", None), ("e", "c", {"totalcharges": None, "contract": " Month-to-Month"}),
             ("f", "c", {"churn": None, "contract": None})]
    rows = [record(change_value(op, None if op != "d" else customer(k), None if over is None else customer(k, **over), 100 + i), i)
            for i, (k, op, over) in enumerate(steps)]
    changes = history.decoded_changes(records_df(spark, rows + rows[:3]), CUSTOMER, CHURN_TOPIC)
    model = churn_jobs.saved_model(spark, sf0001)
    bands = {r.risk_band: r for r in churn.churn_outcomes(changes, model).collect()}
    assert sum(r.customers for r in bands.values()) == 4 and sum(r.churned for r in bands.values()) == 2
    assert tuple(bands.pop(None)) == (None, 1, 0, None, 0.0)
    assert all(band / 10 <= r.mean_risk <= (band + 1) / 10 for band, r in bands.items())
    types = {r.contract: r for r in churn.revenue_at_risk(changes, model).collect()}
    assert {c: (r.customers, r.monthly_charges, r.unscored) for c, r in types.items()} == {"month-to-month": (2, 100, 1), None: (1, 50, 0)}
    assert all(0 <= r.expected_loss <= r.monthly_charges for r in types.values())
