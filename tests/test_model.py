"""Feature encoding and the churn model: levels, widths, split, invariants, persistence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from changeloom.operators.features import CHURN_CATEGORY_COLUMNS, category_levels, fit_features, feature_array, split_side
from changeloom.operators.model import class_labels, fit_churn_model, forest_of, load_model, save_model, score
from changeloom.plans import churn
from changeloom.session import fresh_path
from changeloom.sources.files import table
from tests.helpers import customer, customer_rows_df


def test_levels_order_ties_as_text(spark):
    rows = [customer(str(i), tenure=t) for i, t in enumerate([2, 10, 2, 10, 3, None])]
    levels = category_levels(customer_rows_df(spark, rows), ["tenure"]).orderBy("index").collect()
    assert [(r["value"], r["frequency"], r["index"]) for r in levels] == [("10", 2, 0.0), ("2", 2, 1.0), ("3", 1, 2.0)]


def test_levels_match_the_fitted_indexer(spark, sf001):
    df = table(spark, sf001, "churn_accounts")
    fitted = fit_features(df).stages[1]
    by_col = dict(zip(fitted.getInputCols(), fitted.labelsArray))
    levels = category_levels(df, CHURN_CATEGORY_COLUMNS)
    for col in CHURN_CATEGORY_COLUMNS:
        ours = [r["value"] for r in levels.where(F.col("column_name") == col).orderBy("index").collect()]
        assert ours == list(by_col[col]), col


def test_unseen_and_null_take_the_extra_index(spark):
    train = customer_rows_df(spark, [customer("1", paymentmethod="Mailed check"), customer("2", paymentmethod="Bank")])
    model = fit_features(train)
    new = customer_rows_df(spark, [customer("3", paymentmethod="Crypto"), customer("4", paymentmethod=None),
                                   customer("5", totalcharges=None)])
    out = {r["customerID"]: r for r in model.transform(new).select("customerID", "PaymentMethod_index", feature_array().alias("f")).collect()}
    assert out["3"]["PaymentMethod_index"] == 2.0 and out["4"]["PaymentMethod_index"] == 2.0
    assert out["5"]["f"] is None and len(out["3"]["f"]) == 15 + 3 + 2 + 2


def test_split_depends_only_on_key(spark, sf001):
    df = table(spark, sf001, "churn_accounts")
    a = df.select("customerID", split_side("customerID").alias("s"))
    b = df.repartition(7).orderBy(F.rand(3)).select("customerID", split_side("customerID").alias("s"))
    assert a.exceptAll(b).count() == 0
    assert a.groupBy("customerID").agg(F.countDistinct("s").alias("n")).where("n > 1").count() == 0
    share = a.where("s = 'train'").count() / a.count()
    assert abs(share - 0.75) <= 0.02


def test_model_invariants_and_reload(spark, sf001):
    sf01 = os.path.join(os.path.dirname(sf001), "sf0.1")
    df = table(spark, sf01, "churn_accounts")
    path = fresh_path(spark, "test-model")
    result = churn.train_churn_model(df, path, fresh_path(spark, "test-report"))
    assert result.reload_identical
    assert result.accuracy > result.majority_share
    forest = forest_of(result.model)
    assert len(forest.trees) == 15 and all(t.depth <= 5 for t in forest.trees)
    rep = result.report
    bad = rep.where(F.col("prediction").isNotNull() & (F.abs(F.col("Prob_0") + F.col("Prob_1") - 1) > 1e-9)).count()
    assert bad == 0
    wrong_class = rep.where((F.col("Prob_1") > F.col("Prob_0")) & (F.col("prediction") != 1.0)).count()
    assert wrong_class == 0
    assert class_labels(result.model) == ["No", "Yes"]


def test_score_does_not_depend_on_the_batch(spark, sf001):
    df = table(spark, sf001, "churn_accounts")
    model, _ = fit_churn_model(df)
    new = table(spark, sf001, "churn_accounts_new")
    whole = score(model, new).select("customerID", "probability")
    alone = score(model, new.limit(5)).select("customerID", "probability")
    assert alone.exceptAll(whole).count() == 0


def test_csv_report_is_one_file(spark, sf001):
    df = table(spark, sf001, "churn_accounts")
    model, _ = fit_churn_model(df)
    path = fresh_path(spark, "test-csv")
    churn.batch_score_churn(model, table(spark, sf001, "churn_accounts_new"), path)
    files = [f for f in os.listdir(path) if not f.startswith(".")]
    assert len(files) == 1 and files[0].endswith(".csv")


def test_saving_twice_works_only_when_asked(spark, sf0001):
    import pytest

    model, _ = fit_churn_model(table(spark, sf0001, "churn_accounts"))
    path = fresh_path(spark, "test-twice")
    save_model(model, path)
    with pytest.raises(Exception):
        save_model(model, path)
    save_model(model, path, overwrite=True)
    assert class_labels(load_model(path)) == class_labels(model)


def test_label_of_null_index_is_null(spark):
    from changeloom.operators.model import label_of

    df = spark.createDataFrame([(None,), (0.0,), (1.0,)], "p double")
    assert [r["l"] for r in df.select(label_of(F.col("p"), ["No", "Yes"]).alias("l")).collect()] == [None, "No", "Yes"]


def test_forest_does_not_depend_on_partitions(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/churn_accounts.parquet")
    scores = []
    for n in (4, 8):
        model, _ = fit_churn_model(rows.repartition(n))
        scores.append(sorted(str(r) for r in score(model, rows).select("customerID", "probability").collect()))
    assert scores[0] == scores[1]
