"""A search index that follows change topics as they grow.

Each micro-batch writes the rows of its records, documents and rejects alike, to a
folder of its own. A document's id comes from topic, partition and offset, and its
source is the payload with whatever fields the message's own schema declares, so a
column added to the source table arrives without a restart. Reading the index keeps
one document per id, as the index itself would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changeloom.operators import search
from changeloom.operators.cdc import dedup_records
from changeloom.streaming import changes


def index_records(records: DataFrame, topics: list[str], root: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Write the documents of the listed topics under ``root/rows`` and counts per topic and micro-batch under ``root/counts``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        written = changes.committed(spark, changes.batch_folder(f"{root}/rows", batch_id))
        if written and changes.committed(spark, changes.batch_folder(f"{root}/counts", batch_id)):
            return
        rows = spark.read.parquet(changes.batch_folder(f"{root}/rows", batch_id)) if written else dedup_records(batch)
        rows, seen = search.counted(rows, topics)
        if written:  # an earlier attempt ended between the two writes
            rows.write.format("noop").mode("overwrite").save()
        else:
            changes.write_batch(rows, f"{root}/rows", batch_id)
        changes.write_batch(search.counts(spark, seen, topics), f"{root}/counts", batch_id)

    rows = search.record_rows(records.where(records["topic"].isin(topics)))
    return changes.start(rows, handle, checkpoint, trigger)


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """The index's documents: ``_index``, ``_id`` and ``_source``."""
    return search.documents(spark.read.parquet(f"{root}/rows")).dropDuplicates(["_id"])


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Each rejected record once: topic, partition, offset and reason."""
    return search.rejects(dedup_records(spark.read.parquet(f"{root}/rows")))
