"""Churn jobs: train and report, batch-score an export, score captured changes.

These compose the operators into the jobs a data team runs:

* ``train_churn_model`` fits encoders and forest, writes the held-out report
  as one CSV file, reports accuracy, saves the whole model and checks that the
  reloaded model scores the held-out rows identically.
* ``batch_score_churn`` loads the saved model and writes the same report for a
  new export.
* ``score_changes`` decodes captured customer changes and adds churn scores;
  it is the batch twin of the streaming job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.functions.scan import blocked_prefix
from changeloom.operators import cdc
from changeloom.operators.features import CHURN_FEATURES, FeatureSpec, folded_label, split_side
from changeloom.operators.model import (
    LABEL_INDEX,
    class_columns,
    class_labels,
    fit_churn_model,
    label_of,
    load_model,
    save_model,
    score,
    with_label,
)
from changeloom.schemas import CUSTOMER, SCORE_COLUMNS, RowLayout, history_columns
from changeloom.session import checkpoint_root
from changeloom.sinks.files import csv_sink

REPORT_COLUMNS = ["customerID", "Churn", "Churn_index", "prediction", "Prob_0", "Prob_1"]


@dataclass
class TrainResult:
    model: PipelineModel
    report: DataFrame
    accuracy: float | None
    majority_share: float | None
    reload_identical: bool


def report(scored: DataFrame, labels: list[str], key: str = "customerID") -> DataFrame:
    """The batch report: id, folded label, label index, prediction, class probabilities."""
    return scored.select(
        key,
        F.col("label_text").alias("Churn"),
        F.col(LABEL_INDEX).alias("Churn_index"),
        "prediction",
        *class_columns(F.col("probability"), labels, as_float=False),
    )


def accuracy(report_df: DataFrame) -> tuple[float | None, float | None]:
    """Held-out accuracy and majority-class share over rows with a prediction."""
    row = (
        report_df.where(F.col("prediction").isNotNull() & F.col("Churn_index").isNotNull())
        .agg(
            F.count("*").alias("n"),
            F.sum((F.col("prediction") == F.col("Churn_index")).cast("int")).alias("correct"),
            F.sum(F.col("Churn_index")).alias("ones"),
        )
        .first()
    )
    if not row or not row["n"]:
        return None, None
    n = row["n"]
    ones = row["ones"] or 0.0
    return row["correct"] / n, max(ones, n - ones) / n


def train_churn_model(
    accounts: DataFrame,
    model_path: str,
    report_path: str | None = None,
    spec: FeatureSpec = CHURN_FEATURES,
    seed: int = 0,
    forest_seed: int = 42,
    check_reload: bool = True,
    overwrite: bool = False,
) -> TrainResult:
    """Fit, report the held-out rows, save the model and check the reload.

    ``overwrite`` replaces an earlier report and model at the given paths.
    """
    model, rows = fit_churn_model(accounts, spec, seed=seed, forest_seed=forest_seed)
    labels = class_labels(model)
    held_out = rows.where((F.col("side") == "test") & F.col(LABEL_INDEX).isNotNull())
    checkpoint_root(accounts.sparkSession)
    held_report = report(score(model, held_out), labels, spec.key).checkpoint()  # scored once for all uses below
    if report_path is not None:
        csv_sink(held_report, report_path, single_file=True, overwrite=overwrite)
    save_model(model, model_path, overwrite=overwrite)
    identical = True
    if check_reload:
        identical = same_scores(model, load_model(model_path), held_out)
    acc, majority = accuracy(held_report)
    return TrainResult(model, held_report, acc, majority, identical)


def held_out_report(model: PipelineModel, accounts: DataFrame, spec: FeatureSpec = CHURN_FEATURES, seed: int = 0) -> DataFrame:
    """The report of the labelled rows that training with ``seed`` held out."""
    labels = class_labels(model)
    test = accounts.where(split_side(spec.key, seed) == "test")
    return report(score(model, with_label(test, labels, spec.label).where(F.col(LABEL_INDEX).isNotNull())), labels, spec.key)


#: Scores are ranked in steps of 2**-52, the rounding error of a probability.
SCORE_STEPS = 1 << 52


def _pairs_won(rows: DataFrame, group: list[str], probability: str, counts: dict[str, Column]) -> DataFrame:
    """Per group, how many rows meet each condition of ``counts``, and ``won``.

    ``won`` is the number of (yes, no) pairs in which the yes row scores higher,
    equal scores counting half. Rows are counted per score, and running totals
    over blocks of scores give the no rows below each.
    """
    step = F.round(F.col(probability) * F.lit(SCORE_STEPS)).cast("long").alias("score")
    by_score = rows.groupBy(*group, step).agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    ranked = blocked_prefix(by_score, group, "score", sums={"no_below": "no"}, block=SCORE_STEPS >> 14)
    won = F.sum(F.col("yes") * (F.col("no_below") + F.col("no") / 2))
    return ranked.groupBy(*group).agg(*[F.sum(n).alias(n) for n in counts], won.alias("won"))


def model_quality(reports: dict[str, DataFrame]) -> DataFrame:
    """How well predictions fit their labels, one row per named report.

    Rows without a label or a prediction are left out. ``roc_area`` is the
    share of (Yes, No) pairs in which the Yes row scores higher, equal scores
    counting half.
    """
    rows = None
    for name, df in reports.items():
        part = df.where(F.col("Churn").isNotNull() & F.col("prediction").isNotNull()).withColumn("data", F.lit(name))
        rows = part if rows is None else rows.unionByName(part)
    churned, flagged = F.col("Churn") == "Yes", F.col("prediction") == 1
    totals = _pairs_won(rows, ["data"], "Prob_1", {
        "yes": churned, "no": ~churned, "hits": churned & flagged, "false_hits": ~churned & flagged})
    names = rows.sparkSession.createDataFrame([(n,) for n in reports], "data string")
    counted = names.join(totals, "data", "left").fillna(0, ["yes", "no", "hits", "false_hits"])
    n = F.col("yes") + F.col("no")
    return counted.select(
        "data", n.alias("rows"), F.col("yes").alias("churned"), F.col("hits").alias("found"), F.col("false_hits").alias("false_alarms"),
        F.try_divide(F.col("hits") + F.col("no") - F.col("false_hits"), n).alias("accuracy"),
        F.try_divide(F.greatest("yes", "no"), n).alias("majority_share"),
        F.try_divide(F.col("won"), F.col("yes").cast("double") * F.col("no")).alias("roc_area"),
    )


#: Rows among which values are exchanged in one task, about.
EXCHANGE_ROWS = 1 << 16


def exchanged_rows(rows: DataFrame, names: list[str], exchanges: int, seed: int = 0) -> DataFrame:
    """Copies of ``rows`` in which one column's values have changed places at random.

    Adds ``feature`` and ``exchange`` (from 1). Each exchange gives one copy of
    every row for each of ``names``, and one copy with feature '' that is as it was.
    Rows are dealt into random groups and put in random order there; each takes
    the value of the row that many places on. All follows from hashes of the
    rows' values, so that a second run gives the same.
    """
    columns = rows.columns
    apart = rows.groupBy(*columns).agg((F.count("*") - 1).alias("_more"))  # equal rows get numbers, in two steps
    apart = apart.select("*", F.explode(F.expr("sequence(0, _more div 65536)")).alias("_high"))
    apart = apart.select("*", F.explode(F.expr("sequence(0, least(65535, _more - 65536 * _high))")).alias("_low"))
    groups = rows.count() // EXCHANGE_ROWS + 1
    placed = apart.select(F.struct(*columns).alias("own"), F.xxhash64(F.lit(seed), *columns, "_high", "_low").alias("place"))
    placed = placed.withColumn("group", F.pmod("place", F.lit(groups)))
    group = Window.partitionBy("group")
    placed = placed.select("group", "own", (F.row_number().over(group.orderBy("place", "own")) - 1).alias("at"),
                           F.count("*").over(group).alias("size"))
    takers = placed.select("group", "own", "size", "at", F.explode(F.sequence(F.lit(1), F.lit(exchanges))).alias("exchange"))
    takers = takers.withColumn("at", F.pmod(F.col("at") + F.col("exchange"), F.col("size")))
    givers = placed.select("group", F.col("at").cast("long").alias("at"), F.col("own").alias("other"))
    both = takers.join(givers, ["group", "at"])
    both = both.select("exchange", "own", "other", F.explode(F.array(*[F.lit(n) for n in ["", *names]])).alias("feature"))
    taken = {n: F.when(F.col("feature") == n, F.col("other")[n]).otherwise(F.col("own")[n]) for n in names}
    return both.select("feature", "exchange", *[taken.get(c, F.col("own")[c]).alias(c) for c in columns])


def churn_drivers(model: PipelineModel, accounts: DataFrame, spec: FeatureSpec = CHURN_FEATURES, seed: int = 0,
                  exchanges: int = 5) -> DataFrame:
    """How much the model's ranking of held-out rows depends on each feature.

    One row per feature: ``roc_area`` as in ``model_quality``; ``shuffled_area``,
    the same after the feature's values have changed places among the rows, over
    several exchanges; and the loss. All are null if a class is missing.
    """
    names = [*spec.categorical, *spec.numeric]
    rows = accounts.where(split_side(spec.key, seed) == "test").select(folded_label(spec.label).alias("label"), *names)
    rows = rows.dropna(subset=["label", *spec.numeric])
    scored = _with_risk(model, exchanged_rows(rows, names, exchanges, seed))
    churned = F.col("label") == "Yes"
    won = _pairs_won(scored, ["feature", "exchange"], "risk", {"yes": churned, "no": ~churned})
    area = F.try_divide(F.sum("won"), F.sum(F.col("yes").cast("double") * F.col("no")))
    areas = won.groupBy("feature").agg(area.alias("shuffled_area"))
    listed = accounts.sparkSession.createDataFrame([(n,) for n in ["", *names]], "feature string").join(areas, "feature", "left")
    whole = F.max(F.when(F.col("feature") == "", F.col("shuffled_area"))).over(Window.partitionBy())  # one row per feature
    return listed.select("feature", whole.alias("roc_area"), "shuffled_area").where("feature <> ''").withColumn(
        "area_loss", F.col("roc_area") - F.col("shuffled_area"))


def risk_movement(changes: DataFrame, model: PipelineModel, layout: RowLayout = CUSTOMER) -> DataFrame:
    """Churn risk of each present customer's first and latest captured row.

    ``changes`` comes from ``history.decoded_changes``. Columns: the key,
    first_lsn, last_lsn, risk_first, risk_now and risk_change; a risk is null
    when that row lacks a charge.
    """
    image = F.struct("lsn", "op", *[n for n in layout.names if n != layout.key])
    ends = changes.groupBy(layout.key).agg(
        F.min_by(image, F.when(F.col("op") != "d", F.col("lsn"))).alias("first"), F.max_by(image, F.col("lsn")).alias("last")
    )
    both = ends.where(F.col("last.op") != "d").select(layout.key, F.posexplode(F.array("first", "last")).alias("is_last", "image"))
    scored = score(model, both.select(layout.key, "is_last", "image.*"))
    risk = F.get(F.col("probability"), F.lit(class_labels(model).index("Yes")))
    first, last = F.col("is_last") == 0, F.col("is_last") == 1
    moved = scored.withColumn("risk", risk).groupBy(layout.key).agg(
        F.max(F.when(first, F.col("lsn"))).alias("first_lsn"), F.max(F.when(last, F.col("lsn"))).alias("last_lsn"),
        F.max(F.when(first, F.col("risk"))).alias("risk_first"), F.max(F.when(last, F.col("risk"))).alias("risk_now"),
    )
    return moved.withColumn("risk_change", F.col("risk_now") - F.col("risk_first"))


def _folded(column: str | Column) -> Column:
    return F.lower(F.trim(column))


def _with_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the chance of class Yes as ``risk``; null where a charge is missing."""
    return score(model, rows).withColumn("risk", F.get(F.col("probability"), F.lit(class_labels(model).index("Yes"))))


def revenue_at_risk(changes: DataFrame, model: PipelineModel, layout: RowLayout = CUSTOMER) -> DataFrame:
    """Monthly charges of present customers and what of them their churn risk puts at stake, per contract type.

    ``changes`` comes from ``history.decoded_changes``. Customers that have
    churned are left out. Contracts are compared without case and outer spaces;
    null is a type of its own.
    """
    image = F.struct("op", *[n for n in layout.names if n != layout.key])
    latest = changes.groupBy(layout.key).agg(F.max_by(image, F.col("lsn")).alias("last")).select(layout.key, "last.*")
    present = latest.where((F.col("op") != "d") & ~F.coalesce(_folded("Churn") == "yes", F.lit(False)))
    charge = F.col("MonthlyCharges").cast("long")
    return _with_risk(model, present).groupBy(_folded("Contract").alias("contract")).agg(
        F.count("*").alias("customers"), F.coalesce(F.sum(charge), F.lit(0)).alias("monthly_charges"),
        F.coalesce(F.sum(F.col("risk") * charge), F.lit(0.0)).alias("expected_loss"),
        F.count_if(F.col("risk").isNull()).alias("unscored"))


def churn_outcomes(changes: DataFrame, model: PipelineModel, layout: RowLayout = CUSTOMER) -> DataFrame:
    """How many customers of each band of first risk churned later.

    ``changes`` comes from ``history.decoded_changes``. Followed are the
    customers whose first change has a row that had not churned. Bands are tenths
    of the risk, 0 to 9; customers without a risk have the band null.
    """
    image = F.struct("op", *[n for n in layout.names if n != layout.key])
    churned = (F.col("op") != "d") & (_folded("Churn") == "yes")
    followed = changes.groupBy(layout.key).agg(F.min_by(image, F.col("lsn")).alias("first"),
                                               F.coalesce(F.max(churned), F.lit(False)).alias("churned_later"))
    followed = followed.select(layout.key, "churned_later", "first.*").where((F.col("op") != "d") & (_folded("Churn") == "no"))
    tenths = F.array(*[F.lit(i / 10) for i in range(1, 10)])
    band = F.when(F.col("risk").isNotNull(), F.size(F.filter(tenths, lambda t: t <= F.col("risk"))))
    return _with_risk(model, followed).groupBy(band.alias("risk_band")).agg(
        F.count("*").alias("customers"), F.count_if("churned_later").alias("churned"), F.avg("risk").alias("mean_risk"),
        F.avg(F.col("churned_later").cast("int")).alias("churned_share"))


def same_scores(a: PipelineModel, b: PipelineModel, df: DataFrame) -> bool:
    """True when two models give exactly the same class probabilities on every row."""
    return compare_models(a, b, df).where(~F.col("same_prediction") | (F.col("prob_saved") != F.col("prob_loaded"))).isEmpty()


def compare_models(a: PipelineModel, b: PipelineModel, df: DataFrame, key: str = "customerID") -> DataFrame:
    """Score each row with both models in one pass; Yes-class probability of each."""
    labels = class_labels(a)
    yes = labels.index("Yes") if "Yes" in labels else len(labels) - 1
    first = score(a, df).select(*df.columns, F.col("probability")[yes].alias("prob_saved"),
                                F.col("prediction").alias("_pred_saved"))
    second = score(b, first)
    same = F.when(F.col("prob_saved").isNotNull(), F.col("_pred_saved") == F.col("prediction"))
    return second.select(key, "prob_saved", F.col("probability")[yes].alias("prob_loaded"), same.alias("same_prediction"))


def batch_score_churn(model: PipelineModel, export: DataFrame, report_path: str | None = None,
                      spec: FeatureSpec = CHURN_FEATURES, overwrite: bool = False) -> DataFrame:
    """Score a new export with a loaded model; write the report if a path is given."""
    labels = class_labels(model)
    scored = score(model, with_label(export, labels, spec.label))
    out = report(scored, labels, spec.key)
    if report_path is not None:
        csv_sink(out, report_path, single_file=True, overwrite=overwrite)
    return out


def score_history(model: PipelineModel, history: DataFrame, layout: RowLayout = CUSTOMER) -> DataFrame:
    """Add Prediction, ProbabilityNo and ProbabilityYes to decoded history rows.

    Works on a stream as on a batch. Deletes and rows with a missing charge
    get null scores. Output columns follow the scored history table.
    """
    labels = class_labels(model)
    scored = score(model, history)
    probs = class_columns(F.col("probability"), labels, as_float=True)
    names = [n for n, _ in history_columns(layout, scored=True)]
    prob_cols = {f"Probability{l}": c for l, c in zip(labels, probs)}
    cols = []
    for n in names:
        if n == "Prediction":
            cols.append(label_of(F.col("prediction"), labels).alias("Prediction"))
        elif n in prob_cols:
            cols.append(prob_cols[n])
        elif n in ("ProbabilityNo", "ProbabilityYes"):
            cols.append(F.lit(None).cast("float").alias(n))
        else:
            cols.append(F.col(n))
    return scored.select(*cols)


def score_changes(records: DataFrame, model: PipelineModel, topic: str, layout: RowLayout = CUSTOMER) -> DataFrame:
    """Decode customer changes and score them: the 28-column scored history."""
    return score_history(model, cdc.change_history(records, layout, topic), layout)


SCORED_NAMES = [n for n, _ in SCORE_COLUMNS]

__all__ = [
    "REPORT_COLUMNS",
    "TrainResult",
    "accuracy",
    "batch_score_churn",
    "compare_models",
    "load_model",
    "report",
    "score_changes",
    "score_history",
    "train_churn_model",
]
