"""Plan shape: filters reach the scan, values are parsed once, no Python UDFs and no Cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

from changeloom.plans import change_jobs, churn_jobs, metric_jobs, search_jobs

BATCH_JOBS = [
    change_jobs.cdc_history, change_jobs.capture_changes, change_jobs.customer_state_batch, change_jobs.capture_latency,
    churn_jobs.score_changes_batch, search_jobs.log_event_documents, metric_jobs.series_instant,
    metric_jobs.value_changes, metric_jobs.alert_hold, metric_jobs.series_ratio, metric_jobs.consumer_lag,
]


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_no_python_udf_or_cartesian(spark, sf0001):
    for job in BATCH_JOBS:
        plan = _plan(job(spark, sf0001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_topic_filter_is_pushed_and_json_parsed_once(spark, sf0001):
    plan = _plan(change_jobs.cdc_history(spark, sf0001))
    assert "EqualTo(topic,cdcsrv.public.person_churn_history)" in plan
    assert plan.count("from_json(") == 1  # one parse: the generator drops bad rows


def test_metric_name_filter_reaches_scan(spark, sf0001):
    plan = _plan(metric_jobs.series_threshold(spark, sf0001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(name," in line for line in pushed), pushed


def test_scoring_changes_is_compiled(spark, sf0001):
    """The JVM interprets methods of more than 8000 bytes, however often they run."""
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", _plan(churn_jobs.score_changes_batch(spark, sf0001), "codegen"))
    assert sizes and max(map(int, sizes)) <= 8000
