"""Search-document and log-shipping jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators import logs, search
from changeloom.plans import churn_jobs
from changeloom.schemas import SCORED_TOPIC
from changeloom.session import fresh_path
from changeloom.sinks.files import append_table, write_bulk
from changeloom.sources.files import table

LOG_TOPIC = "container-logs"
LOG_PARTITIONS = 3


def write_index(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Write documents as bulk files per index, and rejected records as a table; returns the documents.

    The records are parsed once: their rows are written to the shared folder and
    both outputs and the result are read from there.
    """
    out = fresh_path(spark, "index")
    rows.write.parquet(f"{out}/records")
    written = spark.read.parquet(f"{out}/records")
    write_bulk(search.documents(written), f"{out}/documents")
    append_table(search.rejects(written), f"{out}/rejected")
    return search.documents(written)


def index_change_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Both change topics as search documents; bulk files are written per index, rejects reported."""
    return write_index(spark, search.record_documents(table(spark, folder, "change_records")))


def published_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Scored-change messages as a broker holds them: written once, each with its partition and offset.

    Messages are unkeyed, so the partition is a hash of the value over three
    partitions. Offsets are fixed by the write: whoever reads the topic again
    sees the same ones.
    """
    path = fresh_path(spark, "scored_topic")
    churn_jobs.topic_publish(spark, folder).select(
        "topic", "key", "value",
        F.pmod(F.xxhash64("value"), F.lit(3)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
    ).write.parquet(path)
    return spark.read.parquet(path)


def index_scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Published scored changes as search documents keyed by topic, partition and offset; rejects reported."""
    docs = write_index(spark, search.record_documents(published_messages(spark, folder), F.lit(SCORED_TOPIC)))
    return docs.select("_index", "_id", F.get_json_object("_source", "$.customerID").alias("customerID"), "_source")


def index_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First ten change documents of the change-topic index pattern with a capped total."""
    docs = search.documents(search.record_documents(table(spark, folder, "change_records")))
    return search.preview(docs, "cdcsrv.public.*", 10)


def container_log_events(spark: SparkSession, folder: str) -> DataFrame:
    """Container log lines as log events (one per logical line, with byte offsets)."""
    return logs.log_events(table(spark, folder, "log_lines"))


def log_event_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log events as search documents in daily indices."""
    return logs.log_documents(container_log_events(spark, folder))


def log_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Log events as messages spread evenly over a three-partition topic."""
    return logs.forward_events(container_log_events(spark, folder), LOG_TOPIC, LOG_PARTITIONS)


def log_search(spark: SparkSession, folder: str) -> DataFrame:
    """Newest log documents containing the word 'timed', with a capped total."""
    return search.search_word(log_event_documents(spark, folder), "container-logs-*", "timed", 10)
