"""The random-forest churn classifier: training, scoring and persistence.

The saved model is one ``PipelineModel``: the fitted encoders, the forest
and a stage that names the predicted class from the label encoding. Loading
it and calling ``transform`` is all a scoring job does; nothing is refitted.
Rows with a missing charge are scored with placeholder numbers and their
outputs nulled afterwards, which keeps scoring a single pass (no split and
union of the input, which a stream could not do cheaply).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.features import (
    CHURN_FEATURES,
    FEATURES_OK,
    FeatureSpec,
    fit_features,
    folded_label,
    level_count,
)

LABEL_TEXT = "label_text"
LABEL_INDEX = "label_index"
PREDICTED_INDEX = "predicted_index"
PREDICTED_LABEL = "predicted_label"
RAW = "raw_votes"
PROBABILITY = "class_probability"


def fit_label_encoding(df: DataFrame) -> list[str]:
    """Labels in index order: alphabetical over the folded label (``No``, ``Yes``)."""
    indexer = StringIndexer(inputCol=LABEL_TEXT, outputCol=LABEL_INDEX, stringOrderType="alphabetAsc")
    return list(indexer.fit(df.where(F.col(LABEL_TEXT).isNotNull())).labels)


def with_label(df: DataFrame, labels: list[str], label: str = "Churn") -> DataFrame:
    """Add the folded label text and its index under ``labels`` (null if neither)."""
    text = folded_label(label)
    index = F.array_position(F.array(*[F.lit(x) for x in labels]), text) - 1
    return df.withColumn(LABEL_TEXT, text).withColumn(
        LABEL_INDEX, F.when(index >= 0, index.cast("double"))
    )


#: Training rows in a partition, about; bootstrap samples are drawn for each partition.
PARTITION_ROWS = 1 << 16


def train_forest(
    train: DataFrame,
    features: PipelineModel,
    labels: list[str],
    trees: int = 15,
    max_bins: int = 100,
    max_depth: int = 5,
    seed: int = 42,
    partition_rows: int = PARTITION_ROWS,
) -> PipelineModel:
    """Fit the forest on encoded training rows and return the whole scoring model.

    ``train`` must hold rows with a label index and all numbers present. A
    category with more levels than ``max_bins`` is an error. Rows are dealt
    out by customer id, ``partition_rows`` to a partition, and sorted, so that the
    fitted trees depend neither on the number of cores nor on how the input was
    partitioned. Every split
    considers all features: churn is carried by a few strong columns
    (contract, tenure, internet service), which a random feature subset per
    split often misses in a shallow tree.
    """
    levels = level_count(features)
    if levels > max_bins:
        raise ValueError(f"a category has {levels} levels; max_bins must be at least that, not {max_bins}")
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol=LABEL_INDEX,
        predictionCol=PREDICTED_INDEX,
        probabilityCol=PROBABILITY,
        rawPredictionCol=RAW,
        numTrees=trees,
        maxBins=max_bins,
        maxDepth=max_depth,
        impurity="gini",
        bootstrap=True,
        featureSubsetStrategy="all",
        seed=seed,
    )
    dealt = train.repartition(max(1, -(-train.count() // partition_rows)), "customerID")
    encoded = features.transform(dealt.sortWithinPartitions("customerID", F.xxhash64(*train.columns)))
    fitted = forest.fit(encoded)
    namer = IndexToString(inputCol=PREDICTED_INDEX, outputCol=PREDICTED_LABEL, labels=labels)
    return PipelineModel(stages=[*features.stages, fitted, namer])


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    return next(s for s in model.stages if isinstance(s, RandomForestClassificationModel))


def class_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[-1].getLabels())


def scored_or_null(c: Column) -> Column:
    """A model output, null for rows the model could not take (a missing number)."""
    return F.when(F.col(FEATURES_OK), c)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply the model: adds raw votes, probabilities, predicted index and label.

    Outputs are arrays (``raw``, ``probability``) and scalars, null where a
    number was missing.
    """
    out = model.transform(df)
    return out.withColumn("raw", scored_or_null(vector_to_array(F.col(RAW)))).withColumn(
        "probability", scored_or_null(vector_to_array(F.col(PROBABILITY)))
    ).withColumn("prediction", scored_or_null(F.col(PREDICTED_INDEX))).withColumn(
        "Prediction_label", scored_or_null(F.col(PREDICTED_LABEL))
    )


def class_columns(probability: Column, labels: list[str], as_float: bool) -> list[Column]:
    """One probability column per class: ``Prob_<i>`` doubles or ``Probability<Label>`` floats."""
    cols = []
    for i, name in enumerate(labels):
        c = probability[i]
        cols.append(c.cast("float").alias(f"Probability{name}") if as_float else c.alias(f"Prob_{i}"))
    return cols


def label_of(index: Column, labels: list[str]) -> Column:
    """The label text of a class index under the label encoding; null for a null index.

    Written as a ``CASE`` over the class indices: ``element_at`` on a literal
    array does not give null for a null index.
    """
    out = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(labels))):
        out = F.when(index == F.lit(float(i)), F.lit(name)).otherwise(out)
    return out


def tree_summary(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree of the forest: depth, node count and weight."""
    forest = forest_of(model)
    rows = [
        (i, int(t.depth), int(t.numNodes), float(w))
        for i, (t, w) in enumerate(zip(forest.trees, forest.treeWeights))
    ]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int, weight double")


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save encoders and forest together as one model.

    With ``overwrite`` an earlier save at ``path`` is replaced; callers set it
    only for a folder they created themselves in the same run.
    """
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def fit_churn_model(
    accounts: DataFrame,
    spec: FeatureSpec = CHURN_FEATURES,
    seed: int = 0,
    forest_seed: int = 42,
    trees: int = 15,
    max_bins: int = 100,
) -> tuple[PipelineModel, DataFrame]:
    """Fit encoders on all labelled-export rows and the forest on the training side.

    Returns the model and the export with ``side``, label text and label index.
    """
    from changeloom.operators.features import split_side

    features = fit_features(accounts, spec)
    labelled = accounts.withColumn(LABEL_TEXT, folded_label(spec.label))
    labels = fit_label_encoding(labelled)
    rows = with_label(accounts, labels, spec.label).withColumn("side", split_side(spec.key, seed))
    train = rows.where(
        (F.col("side") == "train")
        & F.col(LABEL_INDEX).isNotNull()
        & F.col(spec.numeric[0]).isNotNull()
        & F.col(spec.numeric[1]).isNotNull()
    )
    model = train_forest(train, features, labels, trees=trees, max_bins=max_bins, seed=forest_seed)
    return model, rows
