"""Change-capture jobs over a folder of tables.

Each function takes a session and the folder holding the tables (one
``<name>.parquet`` per table) and returns the job's result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators import capture, cdc, envelope, history
from changeloom.schemas import CHURN_TOPIC, CUSTOMER, IDENTITY, IDENTITY_TOPIC
from changeloom.session import fresh_path
from changeloom.sinks.files import append_table
from changeloom.sources.files import table

SERVER = "cdcsrv"
SCHEMA = "public"


def records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "change_records")


def record_text(spark: SparkSession, folder: str) -> DataFrame:
    """Key and value of every change record as text."""
    return cdc.record_text(records(spark, folder))


def cdc_after_image(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 customer columns of each customer change's after image."""
    return cdc.after_image(records(spark, folder), CUSTOMER, CHURN_TOPIC)


def cdc_before_image(spark: SparkSession, folder: str) -> DataFrame:
    """The before image of each valid change as JSON text."""
    return cdc.before_image(records(spark, folder))


def cdc_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Operation, envelope time and broker time of each valid change."""
    return cdc.change_metadata(records(spark, folder))


def cdc_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customer changes in the 25-column history layout."""
    return cdc.change_history(records(spark, folder), CUSTOMER, CHURN_TOPIC)


def identity_capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """Identity changes in the 10-column history layout, appended to the identity history table."""
    history = cdc.change_history(records(spark, folder), IDENTITY, IDENTITY_TOPIC)
    path = fresh_path(spark, "identity_history")
    append_table(history, path)
    return spark.read.parquet(path)


def malformed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every record; rejected ones are written with their raw value to a quarantine table."""
    classified = cdc.classify_records(records(spark, folder))
    quarantine = fresh_path(spark, "quarantine")
    append_table(classified.where(F.col("status") != "ok"), quarantine)
    return classified.select("topic", "partition", "offset", "status", "reason")


def changes_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return cdc.dedup_records(records(spark, folder))


def customer_state_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each present customer's latest row, folded as one batch."""
    return cdc.current_state(cdc.latest_per_key(records(spark, folder), CUSTOMER, CHURN_TOPIC))


def identity_state_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each present person's latest identity row, folded as one batch."""
    latest = cdc.latest_per_key(records(spark, folder), IDENTITY, IDENTITY_TOPIC)
    return cdc.current_state(latest).withColumn("id", F.col("id").cast("bigint"))


def capture_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Capture and delivery delay of each distinct change."""
    return cdc.capture_latency(records(spark, folder)).drop("timestamp")


def capture_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delivery-delay percentiles per topic and hour."""
    return cdc.latency_quantiles(cdc.capture_latency(records(spark, folder)))


def envelope_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Customer changes decoded with the schemas embedded in the messages."""
    churn = cdc.for_topics(records(spark, folder), CHURN_TOPIC)
    return envelope.decode_envelopes(churn)


def envelope_encode(spark: SparkSession, folder: str) -> DataFrame:
    """History rows wrapped as self-describing JSON messages."""
    history = cdc.change_history(records(spark, folder), CUSTOMER, CHURN_TOPIC)
    return envelope.encode_rows(history, "person_churn_history_captured", keep=["customerID", "operation", "ts_ms"])


def _snapshots(spark: SparkSession, folder: str):
    snaps = table(spark, folder, "account_snapshots")
    return capture.version(snaps, 1, CUSTOMER), capture.version(snaps, 2, CUSTOMER)


def _identity_snapshots(spark: SparkSession, folder: str):
    snaps = table(spark, folder, "identity_snapshots")
    return capture.version(snaps, 1, IDENTITY), capture.version(snaps, 2, IDENTITY)


def capture_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Insert, update and delete events between the two customer table versions."""
    old, new = _snapshots(spark, folder)
    return capture.events_as_json(capture.capture_events(old, new, CUSTOMER), CUSTOMER)


def identity_capture_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Insert, update and delete events between the two identity table versions."""
    snaps = table(spark, folder, "identity_snapshots")
    old = capture.version(snaps, 1, IDENTITY).withColumn("id", F.col("id").cast("int"))
    new = capture.version(snaps, 2, IDENTITY).withColumn("id", F.col("id").cast("int"))
    events = capture.events_as_json(capture.capture_events(old, new, IDENTITY), IDENTITY)
    return events.withColumn("id", F.col("id").cast("bigint"))


def snapshot_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every current customer row as a snapshot-read event."""
    _, new = _snapshots(spark, folder)
    return capture.snapshot_events(new, CUSTOMER)


def cdc_route(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot events of both tables, routed by the table allow-list to their topics."""
    _, customers = _snapshots(spark, folder)
    _, people = _identity_snapshots(spark, folder)
    churn = capture.tag_events(capture.snapshot_events(customers, CUSTOMER), SCHEMA, CUSTOMER.table, CUSTOMER)
    ident = capture.tag_events(capture.snapshot_events(people, IDENTITY), SCHEMA, IDENTITY.table, IDENTITY)
    cols = ["schema_name", "table_name", "record_key", "op"]
    events = churn.select(*cols).unionByName(ident.select(*cols))
    routed = capture.route(events, [f"{SCHEMA}.{CUSTOMER.table}"], SERVER)
    return routed.select("topic", "record_key")


def cdc_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Customer change events as broker messages (key JSON, value with schema)."""
    old, new = _snapshots(spark, folder)
    events = capture.capture_events(old, new, CUSTOMER)
    return capture.encode_changes(events, CUSTOMER, SERVER)


def _stored(spark: SparkSession, df: DataFrame, kind: str) -> DataFrame:
    """Write decoded changes once, so that later passes read columns instead of parsing messages again."""
    path = fresh_path(spark, kind)
    df.write.parquet(path)
    return spark.read.parquet(path)


def customer_history_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each version of a customer's row with the time span in which it held."""
    changes = _stored(spark, history.decoded_changes(records(spark, folder), CUSTOMER, CHURN_TOPIC), "decoded_changes")
    return history.row_periods(changes, CUSTOMER)


def lost_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of both tables that don't continue the row their key's previous change left."""
    images = history.change_images(cdc.for_topics(records(spark, folder), [CHURN_TOPIC, IDENTITY_TOPIC]))
    return history.lost_changes(_stored(spark, images, "change_images"))
