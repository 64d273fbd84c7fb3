"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the
tables' folder. ``run`` writes each stage's result to the shared folder and reads
it again for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm import exact_copies, jaccard_join, packing, quality_rules, source_mix
from changeloom.session import fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that share 80% of their five-word sequences."""
    return jaccard_join.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut and order documents so that sources meet their target weights."""
    return source_mix.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into pieces and pack their token ids into training sequences, in training order.

    A scan deals out files by size, so the order in which the mix was written is
    restored from file names (longer numbers last) and rows' places in them.
    """
    file = F.col("_metadata.file_name")
    docs = docs.orderBy(F.length(file), file, "_metadata.row_index")
    return packing.pack_documents(docs, in_order=True)


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
