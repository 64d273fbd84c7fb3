"""Churn-model jobs over a folder of tables.

``train_churn_model`` fits the model on ``churn_accounts``, saves it under the
session's shared checkpoint folder and lists it, with its held-out accuracy, in
a table there. Jobs that score load the model listed last, also in a later
process; only when none is listed do they train one first.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators import cdc, drift, envelope, history
from changeloom.operators.features import (
    CHURN_CATEGORY_COLUMNS,
    CHURN_FEATURES,
    category_levels,
    feature_array,
    fit_features,
    folded_label,
    one_hot_arrays,
    split_side,
)
from changeloom.operators.model import (
    fit_churn_model,
    label_of,
    load_model,
    save_model,
    score,
    tree_summary,
)
from changeloom.plans import churn
from changeloom.schemas import CHURN_TOPIC, CUSTOMER, SCORED_TOPIC
from changeloom.session import fresh_path, work_path
from changeloom.sinks.broker import broker_frame
from changeloom.sinks.files import append_table, csv_sink
from changeloom.sources.files import csv_scan, table
from changeloom.streaming.changes import exists

def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "churn_accounts")


def new_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "churn_accounts_new")


def _model_list(spark: SparkSession, folder: str) -> str:
    return work_path(spark, "model_list", folder)


def train_and_save(spark: SparkSession, folder: str) -> churn.TrainResult:
    """Train on the folder's labelled export, save model and report, and list the model as the newest."""
    path = fresh_path(spark, "models")
    result = churn.train_churn_model(accounts(spark, folder), path, fresh_path(spark, "reports"))
    if not result.reload_identical:
        raise AssertionError("the reloaded model does not score the held-out rows identically")
    entry = [(path, result.accuracy, result.majority_share)]
    listed = spark.createDataFrame(entry, "path string, accuracy double, majority_share double")
    listed.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(_model_list(spark, folder))
    return result


def saved_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The newest model that training saved for the folder."""
    if not exists(spark, _model_list(spark, folder)):
        train_and_save(spark, folder)
    listed = spark.read.parquet(_model_list(spark, folder))
    return load_model(listed.agg(F.max_by("path", "saved_at")).first()[0])


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of each category column by falling frequency."""
    return category_levels(accounts(spark, folder), CHURN_CATEGORY_COLUMNS)


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Payment method and contract of each row as one-hot arrays with every level."""
    df = accounts(spark, folder)
    encoded = fit_features(df).transform(df)
    return encoded.select("customerID", "PaymentMethod", "Contract", *one_hot_arrays(encoded))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's 24-wide (for the base levels) feature vector, null when a charge is missing."""
    df = accounts(spark, folder)
    encoded = fit_features(df).transform(df)
    return encoded.select("customerID", feature_array().alias("features"))


def feature_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encoders fitted on the training export, applied unchanged to the new export."""
    encoders = fit_features(accounts(spark, folder))
    encoded = encoders.transform(new_accounts(spark, folder))
    return encoded.select("customerID", feature_array().alias("features"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Side of each labelled row: a seeded hash of the customer id."""
    return accounts(spark, folder).select("customerID", split_side("customerID", 0).alias("side"))


def forest_train(spark: SparkSession, folder: str) -> DataFrame:
    """Depth, node count and weight of each of the 15 trees."""
    return tree_summary(spark, saved_model(spark, folder))


def forest_score(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows with all numbers present, scored by the forest."""
    model = saved_model(spark, folder)
    df = accounts(spark, folder).withColumn("side", split_side("customerID", 0))
    test = df.where((F.col("side") == "test") & F.col("MonthlyCharges").isNotNull() & F.col("TotalCharges").isNotNull())
    return score(model, test).select("customerID", "raw", "probability", "prediction")


def _stand_in_p() -> F.Column:
    return (F.pmod(F.col("tenure"), F.lit(16)) + F.lit(0.5)) / F.lit(16.0)


def class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Class probability columns of a stand-in two-class vector [1 - p, p]."""
    from changeloom.operators.model import class_columns

    df = accounts(spark, folder).where(F.col("tenure").isNotNull())
    vec = F.array(F.lit(1.0) - _stand_in_p(), _stand_in_p())
    labels = ["No", "Yes"]
    return df.select(
        "customerID",
        "tenure",
        *class_columns(vec, labels, as_float=False),
        *class_columns(vec, labels, as_float=True),
    )


def _label_encoding(spark: SparkSession, folder: str) -> list[str]:
    from changeloom.operators.model import LABEL_TEXT, fit_label_encoding

    return fit_label_encoding(accounts(spark, folder).withColumn(LABEL_TEXT, folded_label()))


def predicted_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label text of a stand-in predicted index, named from the label encoding."""
    labels = _label_encoding(spark, folder)
    df = accounts(spark, folder).where(F.col("tenure").isNotNull())
    idx = F.when(_stand_in_p() > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    return df.select("customerID", "tenure", idx.alias("predicted_index"), label_of(idx, labels).alias("Prediction"))


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled rows whose stand-in prediction equals the folded label."""
    labels = _label_encoding(spark, folder)
    df = accounts(spark, folder).where(F.col("tenure").isNotNull())
    pred = label_of(F.when(_stand_in_p() > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)), labels)
    rows = df.select(folded_label().alias("label"), pred.alias("pred")).where(F.col("label").isNotNull())
    agg = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum((F.col("label") == F.col("pred")).cast("long")), F.lit(0)).alias("correct"))
    return agg.select("rows", "correct", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy"))


def train_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, write the held-out report CSV, save and reload-check the model; return the report."""
    return train_and_save(spark, folder).report


def batch_score_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Score the new export with the saved model; the report is also written as one CSV file."""
    model = saved_model(spark, folder)
    return churn.batch_score_churn(model, new_accounts(spark, folder), fresh_path(spark, "reports"))


def churn_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """How well the saved model predicts held-out customers and the newer export."""
    model = saved_model(spark, folder)
    return churn.model_quality({
        "held-out": churn.held_out_report(model, accounts(spark, folder)),
        "new": churn.batch_score_churn(model, new_accounts(spark, folder)),
    })


def churn_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much the saved model's forecasts on held-out customers depend on each feature."""
    return churn.churn_drivers(saved_model(spark, folder), accounts(spark, folder))


def churn_risk_movement(spark: SparkSession, folder: str) -> DataFrame:
    """How the churn risk of each present customer moved from the first captured row to the latest."""
    changes = history.decoded_changes(table(spark, folder, "change_records"), CUSTOMER, CHURN_TOPIC)
    return churn.risk_movement(changes, saved_model(spark, folder))


def revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue that the present customers' churn risk puts at stake, per contract type."""
    changes = history.decoded_changes(table(spark, folder, "change_records"), CUSTOMER, CHURN_TOPIC)
    return churn.revenue_at_risk(changes, saved_model(spark, folder))


def churn_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers once rated at a given risk, how many churned later."""
    changes = history.decoded_changes(table(spark, folder, "change_records"), CUSTOMER, CHURN_TOPIC)
    return churn.churn_outcomes(changes, saved_model(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model feature of the newer export has moved from the training export."""
    amounts = list(CHURN_FEATURES.numeric)
    return drift.column_drift(accounts(spark, folder), new_accounts(spark, folder), list(CHURN_CATEGORY_COLUMNS), amounts)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Yes-class probability before saving and after reloading, per new-export row."""
    model, _ = fit_churn_model(accounts(spark, folder))
    path = fresh_path(spark, "models")
    save_model(model, path)
    save_model(model, path, overwrite=True)  # a second save replaces the first (both made here)
    return churn.compare_models(model, load_model(path), new_accounts(spark, folder))


def score_changes_batch(spark: SparkSession, folder: str) -> DataFrame:
    """For each customer change: the row before it and the churn risk now, as one batch (28 columns)."""
    model = saved_model(spark, folder)
    return churn.score_changes(table(spark, folder, "change_records"), model, CHURN_TOPIC)


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled export to one CSV file with a header and read it back with inferred types."""
    path = fresh_path(spark, "csv")
    csv_sink(accounts(spark, folder), path, single_file=True)
    return csv_scan(spark, path)


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows and decoded change history in one bag, matched by column name."""
    history = cdc.change_history(table(spark, folder, "change_records"), CUSTOMER, CHURN_TOPIC)
    both = accounts(spark, folder).unionByName(history, allowMissingColumns=True)
    return both.select("customerID", "Churn", "MonthlyCharges", "previous_data", "operation", "ts_ms", "recorded_ts")


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The frame handed to the broker writer for the scored-changes topic."""
    scored = score_changes_batch(spark, folder)
    messages = envelope.encode_rows(scored, SCORED_TOPIC)
    return broker_frame(messages, SCORED_TOPIC)


def history_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append decoded changes to an (initially empty) history table and read it back."""
    history = cdc.change_history(table(spark, folder, "change_records"), CUSTOMER, CHURN_TOPIC)
    path = fresh_path(spark, "history")
    append_table(history, path)
    return spark.read.parquet(path)

