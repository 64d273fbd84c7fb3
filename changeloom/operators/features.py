"""Feature encoding for the churn classifier.

Categories are indexed by falling frequency (ties by value text ascending,
so ``10`` precedes ``2``); a null or unseen value takes one extra index equal
to the number of fitted levels. Payment method and contract are one-hot
encoded with every level plus that extra slot. The feature vector joins 15
indices, the two one-hot vectors and the two charges in a fixed order.

All of it is one MLlib pipeline, fitted once and saved with the model, so a
row's features never depend on the other rows it is scored with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns are indexed, one-hot encoded and used as numbers, in order."""

    indexed: tuple[str, ...]
    one_hot: tuple[tuple[str, str], ...]
    numeric: tuple[str, ...]
    key: str = "customerID"
    label: str = "Churn"
    extra_categorical: tuple[str, ...] = field(default=())

    @property
    def categorical(self) -> list[str]:
        """Every column that gets a category index."""
        return list(self.indexed) + [c for c, _ in self.one_hot] + list(self.extra_categorical)

    @property
    def assembled(self) -> list[str]:
        return [f"{c}_index" for c in self.indexed] + [v for _, v in self.one_hot] + [f"{c}_value" for c in self.numeric]


# The churn feature layout: 15 indexed columns in vector order, payment method
# and contract one-hot, then the two charges.
CHURN_FEATURES = FeatureSpec(
    indexed=(
        "InternetService",
        "OnlineBackup",
        "MultipleLines",
        "StreamingTV",
        "Partner",
        "Dependents",
        "StreamingMovies",
        "DeviceProtection",
        "tenure",
        "gender",
        "PaperlessBilling",
        "OnlineSecurity",
        "SeniorCitizen",
        "TechSupport",
        "PhoneService",
    ),
    one_hot=(("PaymentMethod", "PaymentVec"), ("Contract", "ContractVec")),
    numeric=("MonthlyCharges", "TotalCharges"),
)

# Category columns in table order, as the level report lists them.
CHURN_CATEGORY_COLUMNS = (
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "tenure",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
)

FEATURES_OK = "features_ok"


def category_levels(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Levels of each category column: value text, frequency and index.

    One row per column and distinct non-null value. Index 0 is the most
    frequent value; ties order by value text. The columns are unpivoted to
    (column, value) pairs and counted with one partial aggregate; the ranking
    window then runs over distinct values only.
    """
    cols = list(columns)
    pairs = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value"
    )
    counts = pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("frequency"))
    rank = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(rank) - 1).cast("double"))


def _fill_numbers(spec: FeatureSpec) -> SQLTransformer:
    """Stage that makes numbers non-null (0) and flags rows whose numbers were all present."""
    values = ", ".join(f"coalesce(cast(`{c}` as double), 0D) AS `{c}_value`" for c in spec.numeric)
    ok = " AND ".join(f"`{c}` IS NOT NULL" for c in spec.numeric)
    return SQLTransformer(statement=f"SELECT *, {values}, ({ok}) AS {FEATURES_OK} FROM __THIS__")


def feature_pipeline(spec: FeatureSpec = CHURN_FEATURES) -> Pipeline:
    """Unfitted encoder pipeline: number fill, indexers, one-hot encoders, assembler.

    The indexers keep invalid values (null or unseen) at index = levels; the
    encoders are strict, so each one-hot vector has levels + 1 slots.
    """
    cats = spec.categorical
    indexer = StringIndexer(
        inputCols=cats,
        outputCols=[f"{c}_index" for c in cats],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c, _ in spec.one_hot],
        outputCols=[v for _, v in spec.one_hot],
        dropLast=False,
        handleInvalid="error",
    )
    assembler = VectorAssembler(inputCols=spec.assembled, outputCol="features", handleInvalid="error")
    return Pipeline(stages=[_fill_numbers(spec), indexer, encoder, assembler])


def fit_features(df: DataFrame, spec: FeatureSpec = CHURN_FEATURES) -> PipelineModel:
    """Fit the encoders (one indexing pass over all category columns)."""
    return feature_pipeline(spec).fit(df)


def feature_array(features: str = "features") -> Column:
    """The feature vector as an array, null where a number was missing."""
    return F.when(F.col(FEATURES_OK), vector_to_array(F.col(features))).otherwise(F.lit(None))


def one_hot_arrays(encoded: DataFrame, spec: FeatureSpec = CHURN_FEATURES) -> list[Column]:
    return [vector_to_array(F.col(v)).alias(v) for _, v in spec.one_hot]


def level_count(model: PipelineModel) -> int:
    """Largest number of indices any category column can take (levels + 1)."""
    indexer = model.stages[1]
    return max(len(labels) for labels in indexer.labelsArray) + 1


def folded_label(label: str = "Churn") -> Column:
    """The label trimmed and case-folded to ``Yes`` or ``No``; null otherwise."""
    folded = F.lower(F.trim(F.col(label)))
    return F.when(folded == "yes", F.lit("Yes")).when(folded == "no", F.lit("No"))


def split_side(key: str, seed: int = 0, weights: tuple[float, float] = (0.75, 0.25), buckets: int = 10000) -> Column:
    """``train`` or ``test`` from a seeded hash of the key.

    The side depends only on the key and the seed, never on partitioning or
    row order, and one key never falls on both sides.
    """
    share = weights[0] / (weights[0] + weights[1])
    bucket = F.pmod(F.xxhash64(F.lit(seed).cast("int"), F.col(key)), F.lit(buckets))
    return F.when(bucket < F.lit(int(round(share * buckets))), F.lit("train")).otherwise(F.lit("test"))
