"""Batch and streaming scans of files and of the broker.

Tables at rest are Parquet; labelled exports are CSV with a header. Stream
sources take an explicit schema (no inference) and a bound on the records per
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changeloom.schemas import TRANSPORT_SCHEMA


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``, partitioned as its files are."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header; types are inferred unless a schema is given.

    Quoted fields may hold commas, quotes and line breaks; an empty unquoted
    field is null.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def broker_stream(spark: SparkSession, servers: str, topic: str, max_offsets: int | None = None,
                  starting: str = "earliest") -> DataFrame:
    """Subscribe to one broker topic from the earliest offset.

    The broker source has a fixed seven-column schema; ``max_offsets`` bounds
    the records per micro-batch. Needs the Kafka connector on the class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    return reader.load()


#: Size of the files that a stream over a table takes into one micro-batch. A bound on
#: their number would make a table of many small files run as many small micro-batches.
BATCH_BYTES = 256 << 20


def record_file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Captured broker records stored as Parquet files, read as a stream.

    Uses the broker source's schema explicitly; ``max_files`` bounds the files
    per micro-batch. Offsets of processed files are kept in the query's
    checkpoint, so a restart resumes after the last processed file.
    """
    reader = spark.readStream.schema(TRANSPORT_SCHEMA)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the broker records of table ``name`` in ``folder`` (see ``parquet_stream``)."""
    return parquet_stream(spark, folder, name, TRANSPORT_SCHEMA)


def parquet_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                   max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream table ``name`` of ``folder`` with an explicit schema, about ``max_bytes`` of files per micro-batch.

    A file stream needs a folder or a glob; a table's single file is
    addressed with a one-character class (``<name>.parque[t]``), which matches
    only that file.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(max_bytes))
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
