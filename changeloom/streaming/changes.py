"""Structured Streaming jobs over captured change records.

Every job reads records with the broker source's explicit schema, applies
the same DataFrame functions as the batch jobs, and writes each micro-batch
through ``foreachBatch`` to a folder keyed by its batch id. A batch folder
whose write committed is left alone when the batch is replayed; only an
unfinished attempt of that same batch is replaced. With the checkpoint, a
restart resumes after the last committed batch: file output is exactly
once. Broker and database writes stay at least once.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeloom.operators import cdc, envelope
from changeloom.plans.churn import score_history
from changeloom.schemas import RowLayout, SCORED_TOPIC
from changeloom.sinks.broker import broker_frame

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``; any failure but a missing path is raised."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` finished (its commit marker is there)."""
    return exists(spark, f"{folder}/_SUCCESS")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder.

    A replayed batch whose folder is already committed is skipped; an
    unfinished earlier attempt of the same batch is replaced.
    """
    folder = batch_folder(root, batch_id)
    if committed(df.sparkSession, folder):
        return
    df.write.mode("overwrite").parquet(folder)


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None) -> StreamingQuery:
    """Run ``handler`` on each micro-batch, every five seconds unless a trigger is given."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    return writer.start()


def stream_history(records: DataFrame, layout: RowLayout, topic: str, table: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Decode a change stream to its history layout and append each micro-batch to ``table``."""
    history = cdc.change_history(records, layout, topic)
    return start(history, lambda df, bid: write_batch(df, table, bid), checkpoint, trigger)


def stream_decoded(records: DataFrame, topic: str, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode a topic's change messages by the schemas they carry; no row type is given.

    Each micro-batch is written with the fields that its own messages declare, so
    a column added to the source table arrives without a restart. A written field's
    name ends in its type; ``read_decoded`` brings the batches together.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if committed(batch.sparkSession, batch_folder(table, batch_id)):
            return
        # read for its schemas, then for its rows: the messages are too large to be worth keeping in between
        row_type = envelope.embedded_row_type(batch)
        rows = envelope.decode_envelopes(batch, row_type)
        typed = [f"{f.name}:{f.dataType.simpleString()}" for f in row_type.fields]
        write_batch(rows.toDF(*rows.columns[:len(rows.columns) - len(typed)], *typed), table, batch_id)

    return start(cdc.for_topics(records, topic), handle, checkpoint, trigger)


def read_decoded(spark: SparkSession, table: str) -> DataFrame:
    """All rows that ``stream_decoded`` wrote, with every field that any message declared.

    A field whose type has changed between micro-batches is text.
    """
    rows = spark.read.option("mergeSchema", True).parquet(table).drop("batch_id")
    fields: dict[str, list] = {}
    for column in rows.columns:
        fields.setdefault(column.rpartition(":")[0] or column, []).append(F.col(f"`{column}`"))
    return rows.select(*[(own[0] if len(own) == 1 else F.coalesce(*[c.cast("string") for c in own])).alias(name)
                         for name, own in fields.items()])


def stream_scores(
    records: DataFrame,
    model: PipelineModel,
    layout: RowLayout,
    topic: str,
    table: str,
    checkpoint: str,
    publish: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    out_topic: str = SCORED_TOPIC,
) -> StreamingQuery:
    """Decode and score a change stream; write each micro-batch to the table, then to a topic.

    The model is loaded once by the caller and applied to the stream itself,
    so a row's score depends only on its own values. Both writes of a
    micro-batch share one computation: the messages are made from the rows
    that were written to the table.
    """
    scored = score_history(model, cdc.change_history(records, layout, topic), layout)

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)
        written = df.sparkSession.read.schema(df.schema).parquet(batch_folder(table, batch_id))
        publish(broker_frame(envelope.encode_rows(written, out_topic), out_topic), batch_id)

    return start(scored, handle, checkpoint, trigger)


def topic_files(root: str) -> Callable[[DataFrame, int], None]:
    """A publisher that keeps each micro-batch's broker frame as files keyed by batch id."""
    return lambda frame, batch_id: write_batch(frame, root, batch_id)


def topic_broker(servers: str) -> Callable[[DataFrame, int], None]:
    """A publisher that sends each micro-batch's frame to the broker (at least once)."""
    from changeloom.sinks.broker import publish

    return lambda frame, batch_id: publish(frame, servers)


def stream_dedup(records: DataFrame, table: str, checkpoint: str, delay: str = "30 minutes",
                 trigger: dict | None = None) -> StreamingQuery:
    """De-duplicate a record stream with watermark-bounded state; write batches to ``table``."""
    unique = cdc.dedup_records_stream(records, delay)
    return start(unique, lambda df, bid: write_batch(df, table, bid), checkpoint, trigger)


# ---------------------------------------------------------------- keyed state
#
# A keyed table is a set of micro-batch folders. Each holds the batch's latest
# change per key; reading the table folds them to the greatest lsn per key. A
# small batch therefore writes only its own keys, and no merge can lose rows.


def read_state(spark: SparkSession, root: str, layout: RowLayout) -> DataFrame | None:
    """The latest change per key (deletes kept as ``last_op`` d); None when nothing was written yet."""
    if not exists(spark, root):
        return None
    return cdc.merge_latest(spark.read.parquet(root).drop("batch_id"), layout)


def compact_state(spark: SparkSession, root: str, target: str, layout: RowLayout) -> None:
    """Write the folded table to the new folder ``target``, as the batch before all others.

    Run it between two runs of the stream, then start the stream on ``target``
    with its old checkpoint. Deletes stay, since an older change may still come.
    """
    state = read_state(spark, root, layout)
    if state is not None:
        write_batch(state, target, -1)


def stream_state(records: DataFrame, layout: RowLayout, topic: str, root: str, checkpoint: str,
                 trigger: dict | None = None, after: int | None = None) -> StreamingQuery:
    """Upsert a change stream into a keyed table of each key's latest row.

    With ``after``, only changes beyond that log position are applied.
    """
    parsed = cdc.valid_changes(cdc.for_topics(records, topic), layout)
    rows = parsed.select(
        *cdc.row_columns(layout),
        F.col("env.payload.source.lsn").alias("last_lsn"),
        F.col("env.payload.op").alias("last_op"),
    )
    if after is not None:
        rows = rows.where(F.col("last_lsn") > after)
    return start(rows, lambda df, batch_id: write_batch(cdc.merge_latest(df, layout), root, batch_id), checkpoint, trigger)
