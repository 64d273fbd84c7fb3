"""Model reports and risk movement, against plain versions and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeloom.operators import cdc
from changeloom.operators.drift import column_drift
from changeloom.operators.history import change_images, decoded_changes, lost_changes, row_periods
from changeloom.plans import change_jobs, churn, churn_jobs
from changeloom.schemas import CHURN_TOPIC, CUSTOMER
from changeloom.sources.files import table
from tests.helpers import change_value, customer, record, records_df

REPORT = "customerID string, Churn string, Churn_index double, prediction double, Prob_0 double, Prob_1 double"


def _report(spark, rows):
    data = [(str(i), y, None if y is None else float(y == "Yes"), p, None if s is None else 1 - s, s)
            for i, (y, p, s) in enumerate(rows)]
    return spark.createDataFrame(data, REPORT)


def test_quality_matches_pairs_counted_one_by_one(spark):
    rows = [("Yes", 1.0, 0.9), ("Yes", 0.0, 0.3), ("No", 0.0, 0.3), ("No", 1.0, 0.7), ("No", 0.0, 0.1), ("No", 0.0, 0.0),
            ("Yes", 1.0, 1.0), (None, 1.0, 0.8), ("Yes", None, None)]
    got = {r["data"]: r.asDict() for r in churn.model_quality({"a": _report(spark, rows), "none": _report(spark, [])}).collect()}
    yes = [s for y, p, s in rows if y == "Yes" and p is not None]
    no = [s for y, p, s in rows if y == "No"]
    area = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    a = got["a"]
    assert (a["rows"], a["churned"], a["found"], a["false_alarms"]) == (7, 3, 2, 1)
    assert a["accuracy"] == pytest.approx(5 / 7) and a["majority_share"] == pytest.approx(4 / 7)
    assert a["roc_area"] == pytest.approx(area)
    assert got["none"] == {"data": "none", "rows": 0, "churned": 0, "found": 0, "false_alarms": 0, "accuracy": None,
                           "majority_share": None, "roc_area": None}


def test_jobs_share_one_saved_model(spark, sf001):
    held_out = churn_jobs.train_churn_model(spark, sf001)
    listed = spark.read.parquet(churn_jobs._model_list(spark, sf001))
    models = listed.count()
    report = {r["data"]: r for r in churn_jobs.churn_model_report(spark, sf001).collect()}
    assert listed.count() == models  # reporting trains nothing
    newest = listed.orderBy(F.desc("saved_at")).first()
    assert report["held-out"]["accuracy"] == pytest.approx(newest["accuracy"])
    assert report["held-out"]["majority_share"] == pytest.approx(newest["majority_share"])
    assert report["held-out"]["rows"] == held_out.where("prediction IS NOT NULL").count()
    assert report["held-out"]["roc_area"] > 0.6


def test_exchanged_rows_move_one_column_each(spark):
    rows = spark.createDataFrame([(i, f"v{i}", i % 2) for i in range(40)] + [(7, "v7", 1)] * 5, "a int, b string, label int")
    got = churn.exchanged_rows(rows, ["a", "b"], 3).collect()
    before = sorted(tuple(r) for r in rows.collect())
    assert len(got) == 3 * 3 * len(before)
    for exchange in (1, 2, 3):
        own = {f: [r for r in got if r["feature"] == f and r["exchange"] == exchange] for f in ("", "a", "b")}
        assert sorted((r["a"], r["b"], r["label"]) for r in own[""]) == before
        for moved, kept in (("a", "b"), ("b", "a")):
            assert sorted(r[moved] for r in own[moved]) == sorted(r[moved] for r in own[""])
            assert sorted((r[kept], r["label"]) for r in own[moved]) == sorted((r[kept], r["label"]) for r in own[""])
            assert sum(r["b"] != f"v{r['a']}" for r in own[moved]) > 30
    assert sorted(got) == sorted(churn.exchanged_rows(rows.repartition(5), ["a", "b"], 3).collect())
    assert churn.exchanged_rows(rows.limit(0), ["a", "b"], 3).isEmpty()


def test_drivers_of_churn(spark, sf001):
    drivers = {r["feature"]: r for r in churn_jobs.churn_drivers(spark, sf001).collect()}
    assert set(drivers) == set(CUSTOMER.names) - {"customerID", "Churn"}
    report = {r["data"]: r for r in churn_jobs.churn_model_report(spark, sf001).collect()}
    assert {r["roc_area"] for r in drivers.values()} == {report["held-out"]["roc_area"]}
    assert max(r["area_loss"] for r in drivers.values()) > 0.02
    model, accounts = churn_jobs.saved_model(spark, sf001), churn_jobs.accounts(spark, sf001)
    same = churn.churn_drivers(model, accounts.withColumn("Contract", F.lit("One year")).withColumn("tenure", F.lit(None).cast("int")))
    assert {r["feature"]: r["area_loss"] for r in same.collect() if r["feature"] in ("Contract", "tenure")} == {"Contract": 0, "tenure": 0}
    one_class = churn.churn_drivers(model, accounts.where("lower(trim(Churn)) = 'no'")).collect()
    assert len(one_class) == 19 and all(tuple(r)[1:] == (None, None, None) for r in one_class)


def test_risks_are_those_of_the_scored_changes(spark, sf001):
    moved = {r["customerID"]: r for r in churn_jobs.churn_risk_movement(spark, sf001).collect()}
    present = {r["customerID"]: r["last_lsn"] for r in change_jobs.customer_state_batch(spark, sf001).collect()}
    assert {c: r["last_lsn"] for c, r in moved.items()} == present
    lsn = cdc.valid_changes(table(spark, sf001, "change_records").where(F.col("topic") == CHURN_TOPIC), CUSTOMER).select(
        *cdc.row_columns(CUSTOMER), F.col("env.payload.source.lsn").alias("lsn"), F.col("env.payload.op").alias("op")).where("op <> 'd'")
    scored = churn.score(churn_jobs.saved_model(spark, sf001), lsn)
    risks = {(r["customerID"], r["lsn"]): r["risk"] for r in scored.select("customerID", "lsn", F.col("probability")[1].alias("risk")).collect()}
    first = {}
    for c, n in risks:
        first[c] = min(n, first.get(c, n))
    for c, r in moved.items():
        assert r["first_lsn"] == first[c]
        assert r["risk_first"] == risks[c, r["first_lsn"]] and r["risk_now"] == risks[c, r["last_lsn"]]
        if r["first_lsn"] == r["last_lsn"]:
            assert r["risk_change"] in (0, None)


def test_periods_and_lost_changes_of_one_customer(spark):
    a, b, c = customer("x"), customer("x", tenure=13), customer("x", tenure=14, gender=None)
    rows = [record(change_value(op, before, after, lsn=n, ts_ms=1000 * n), n) for n, (op, before, after) in enumerate([
        ("c", None, a), ("r", None, a), ("u", a, b), ("u", c, b), ("d", b, None), ("c", None, b), ("c", None, c)], start=1)]
    records = records_df(spark, [*rows, rows[2], record(None, 99)])
    periods = row_periods(decoded_changes(records, CUSTOMER, CHURN_TOPIC), CUSTOMER).orderBy("period").collect()
    assert [(r["period"], r["tenure"], r["gender"]) for r in periods] == [(1, 12, "Female"), (2, 13, "Female"), (3, 13, "Female"), (4, 14, None)]
    assert [r["valid_to"] for r in periods] == [periods[1]["valid_from"], periods[1]["valid_to"], periods[3]["valid_from"], None]
    assert periods[1]["valid_to"] < periods[2]["valid_from"]
    lost = lost_changes(change_images(records)).orderBy("lsn").collect()
    assert [(r["lsn"], r["op"], r["previous_lsn"]) for r in lost] == [(4, "u", 3), (7, "c", 6)]


def test_drift_of_empty_and_disjoint_tables(spark):
    old = spark.createDataFrame([("a", 1), ("a", 2), (None, None)], "kind string, amount int")
    new = spark.createDataFrame([("b", 5), ("b", 9)], "kind string, amount int")
    got = {r["feature"]: tuple(r)[1:] for r in column_drift(old, new, ["kind"], ["amount"]).collect()}
    assert got["kind"] == pytest.approx((1.0, 2, 1 / 3, 0.0)) and got["amount"] == pytest.approx((1.0, 2, 1 / 3, 0.0))
    none = {r["feature"]: tuple(r)[1:] for r in column_drift(old, new.limit(0), ["kind"], ["amount"]).collect()}
    assert none["kind"][0] is None and none["amount"][:2] == (None, 0)
