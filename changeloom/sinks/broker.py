"""Broker (Kafka) sink: the frame handed to the writer and the writer itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broker_frame(messages: DataFrame, topic: str, key: str | None = None, partition: str | None = None) -> DataFrame:
    """``topic``, binary ``key`` (null when unkeyed), binary ``value`` and an optional partition."""
    cols = [
        F.lit(topic).alias("topic"),
        (F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"),
        F.col("value").cast("binary").alias("value"),
    ]
    if partition:
        cols.append(F.col(partition).cast("int").alias("partition"))
    return messages.select(*cols)


def publish(frame: DataFrame, servers: str) -> None:
    """Send each row as one message; delivery is at least once.

    Uses Spark's built-in broker writer (one producer per task, reused
    across rows). Needs the Kafka connector on the class path.
    """
    frame.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
