"""Streaming jobs over a folder of tables, run to completion.

Each job starts a Structured Streaming query over the change records read
as a stream, runs it with ``availableNow`` (every record available now, in
bounded micro-batches, then stop) and returns what it wrote. In production
the same functions run with the default 5-second processing-time trigger
against the broker source.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.operators import cdc, history, rules
from changeloom.operators.features import fit_features, feature_array
from changeloom.plans import churn_jobs, metric_jobs
from changeloom.schemas import CHURN_TOPIC, CUSTOMER, IDENTITY, IDENTITY_TOPIC
from changeloom.session import fresh_path
from changeloom.sources.files import parquet_stream, table, table_stream
from changeloom.streaming import alerts, bootstrap, changes, index, logs

RUN_ONCE = {"availableNow": True}


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "change_records")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def change_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the customer topic read as a stream from the earliest offset, as written."""
    out, ck = fresh_path(spark, "stream_scan"), fresh_path(spark, "checkpoints")
    stream = cdc.for_topics(_records(spark, folder), CHURN_TOPIC)
    _run(changes.start(stream, lambda df, bid: changes.write_batch(df, out, bid), ck, RUN_ONCE))
    return spark.read.parquet(out).drop("batch_id")


def stream_churn_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customer changes decoded from the stream and appended to the history table."""
    out, ck = fresh_path(spark, "stream_history"), fresh_path(spark, "checkpoints")
    _run(changes.stream_history(_records(spark, folder), CUSTOMER, CHURN_TOPIC, out, ck, RUN_ONCE))
    return spark.read.parquet(out).drop("batch_id")


def stream_envelope_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed columns of customer changes read as a stream, by the schemas that the messages carry."""
    out, ck = fresh_path(spark, "decoded"), fresh_path(spark, "checkpoints")
    _run(changes.stream_decoded(_records(spark, folder), CHURN_TOPIC, out, ck, RUN_ONCE))
    return changes.read_decoded(spark, out)


def stream_score_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer changes decoded and scored from the stream; table and topic written per batch."""
    model = churn_jobs.saved_model(spark, folder)
    out, topic, ck = fresh_path(spark, "scored_history"), fresh_path(spark, "scored_topic"), fresh_path(spark, "checkpoints")
    query = changes.stream_scores(_records(spark, folder), model, CUSTOMER, CHURN_TOPIC, out, ck,
                                  changes.topic_files(topic), RUN_ONCE)
    _run(query)
    return spark.read.parquet(out).drop("batch_id")


def _state(spark: SparkSession, folder: str, layout, topic: str) -> DataFrame:
    root, ck = fresh_path(spark, "state"), fresh_path(spark, "checkpoints")
    _run(changes.stream_state(_records(spark, folder), layout, topic, root, ck, RUN_ONCE))
    state = changes.read_state(spark, root, layout)
    if state is None:
        raise RuntimeError("the stream wrote no state")
    return cdc.current_state(state)


def customer_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each present customer's latest row, upserted from the change stream."""
    return _state(spark, folder, CUSTOMER, CHURN_TOPIC)


def identity_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each present person's latest identity row, upserted from the change stream."""
    return _state(spark, folder, IDENTITY, IDENTITY_TOPIC).withColumn("id", F.col("id").cast("bigint"))


def stream_change_index(spark: SparkSession, folder: str) -> DataFrame:
    """Search documents of both change topics, indexed while the topics grow."""
    root, ck = fresh_path(spark, "change_index"), fresh_path(spark, "checkpoints")
    _run(index.index_records(_records(spark, folder), [CHURN_TOPIC, IDENTITY_TOPIC], root, ck, RUN_ONCE))
    return index.read_index(spark, root)


#: Chunks of a table that are read side by side.
CHUNKS_AT_ONCE = 8


def customer_table_bootstrap(spark: SparkSession, folder: str, chunk_rows: int = 2000) -> DataFrame:
    """A live copy of the customer table, started from a snapshot in chunks while changes are applied.

    The table at a log position is what the changes up to it leave. Chunk reads
    are spread over the whole log, each later than the one before.
    """
    root, ck = fresh_path(spark, "customer_copy"), fresh_path(spark, "checkpoints")
    log = history.decoded_changes(table(spark, folder, "change_records"), CUSTOMER, CHURN_TOPIC)
    log.withColumnsRenamed({"lsn": "last_lsn", "op": "last_op"}).drop("source_ts").write.parquet(f"{root}/log")
    key = CUSTOMER.key
    # ordered by key, so that reading a chunk skips the changes of other keys
    spark.read.parquet(f"{root}/log").repartitionByRange(key).sortWithinPartitions(key).write.parquet(f"{root}/log_by_key")
    log = spark.read.parquet(f"{root}/log_by_key")
    ranges = bootstrap.plan_chunks(spark, root, lambda: log.where(F.col(key).isNotNull()), key, chunk_rows)
    shares = [(i + 1) / (len(ranges) + 1) for i in range(len(ranges))]
    positions = log.agg(F.percentile_approx("last_lsn", shares)).first()[0]
    if positions is None:
        return log.drop("last_op")
    query = changes.stream_state(_records(spark, folder), CUSTOMER, CHURN_TOPIC, f"{root}/rows", ck, RUN_ONCE, positions[0])

    def read(number: int, bounds: tuple) -> DataFrame:
        seen = log.where(bootstrap.in_range(F.col(key), bounds) & (F.col("last_lsn") <= positions[number]))
        return cdc.current_state(cdc.merge_latest(seen, CUSTOMER))

    bootstrap.copy_chunks(spark, root, ranges, read, at_once=CHUNKS_AT_ONCE)
    _run(query)
    return cdc.current_state(changes.read_state(spark, f"{root}/rows", CUSTOMER)).drop("last_op")


LINE_SCHEMA = "host string, path string, line_no long, line string"

#: Files of log lines in one micro-batch; a task may have to hold all of its lines.
LINES_BYTES = 64 << 20


def stream_log_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Container log events shipped to their daily index from lines read as a stream."""
    lines = parquet_stream(spark, folder, "log_lines", T._parse_datatype_string(LINE_SCHEMA), LINES_BYTES)
    out, ck = fresh_path(spark, "shipped_logs"), fresh_path(spark, "checkpoints")
    _run(logs.ship_logs(lines, out, ck, RUN_ONCE))
    return spark.read.parquet(out).drop("batch_id")


SEED_ROWS = 10


def refit_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compatibility mode: encoders re-learned per micro-batch on the batch plus ten seed rows.

    The seed rows are the ten labelled rows with the smallest ids; they are
    dropped again after encoding (they have no ``recorded_ts``). Unlike the
    saved model's encoders, these make a row's features depend on its batch.
    """
    accounts = churn_jobs.accounts(spark, folder)
    seeds = spark.createDataFrame(accounts.orderBy("customerID").limit(SEED_ROWS).collect(), accounts.schema)
    history = cdc.change_history(_records(spark, folder), CUSTOMER, CHURN_TOPIC)
    out, ck = fresh_path(spark, "refit"), fresh_path(spark, "checkpoints")

    def handle(df: DataFrame, batch_id: int) -> None:
        rows = df.drop("previous_data", "ts_ms").persist()  # decoded once, for the encoders and for the features
        try:
            padded = seeds.unionByName(rows, allowMissingColumns=True)
            encoded = fit_features(padded).transform(padded)
            kept = encoded.where(F.col("recorded_ts").isNotNull())
            changes.write_batch(kept.select("customerID", "operation", "recorded_ts", feature_array().alias("features")), out, batch_id)
        finally:
            rows.unpersist()

    _run(changes.start(history, handle, ck, RUN_ONCE))
    return spark.read.parquet(out)


SAMPLE_SCHEMA = "name string, labels string, ts timestamp, value double"

#: Samples in one micro-batch of a replay, about; their series' summaries are held as state.
REPLAY_ROWS = 4_000_000


def time_ranges(samples: DataFrame, rows: int) -> list[DataFrame]:
    """The samples cut into consecutive time ranges of about ``rows`` samples each."""
    n = -(-samples.count() // rows)
    if n < 2:
        return [samples]
    shares = [i / n for i in range(1, n)]
    cuts = [F.timestamp_micros(F.lit(us)) for us in sorted(set(samples.agg(F.percentile_approx(F.unix_micros("ts"), shares)).first()[0]))]
    later = [samples.where((F.col("ts") > low) & (F.col("ts") <= high)) for low, high in zip(cuts, cuts[1:])]
    return [samples.where(F.col("ts") <= cuts[0]), *later, samples.where(F.col("ts") > cuts[-1])]


def stream_alerts(spark: SparkSession, folder: str, replay_rows: int = REPLAY_ROWS) -> DataFrame:
    """All alert rules evaluated continuously over the scraped samples read as a stream.

    The table's files hold samples of any time, and a stream drops what comes long
    after its time. So the samples are replayed in the order of their times, one
    time range after another. Instants are closed by the watermark, so the last ones
    of a finite input stay open when the stream stops.
    """
    samples = metric_jobs.samples(spark, folder).where(F.col("name").isin(list(rules.RULE_METRICS)))
    root, ck = fresh_path(spark, "stream_alerts"), fresh_path(spark, "checkpoints")
    first = datetime.fromisoformat(metric_jobs.GRID_START).replace(tzinfo=timezone.utc)
    for part in time_ranges(samples, replay_rows):
        part.write.mode("append").parquet(f"{root}/samples")
        raw = spark.readStream.schema(SAMPLE_SCHEMA).parquet(f"{root}/samples")
        _run(alerts.stream_hits(metric_jobs.scraped_samples(raw), root, ck, first, metric_jobs.STEP_S, trigger=RUN_ONCE))
    _run(alerts.stream_states(spark, root, fresh_path(spark, "checkpoints"), first, metric_jobs.STEP_S, trigger=RUN_ONCE))
    columns = ("rule string, series string, eval_ts timestamp, state string, active_since timestamp, value double, "
               "severity string, summary string, description string")
    if not changes.exists(spark, f"{root}/states"):
        return spark.createDataFrame([], columns)
    return spark.read.parquet(f"{root}/states").drop("batch_id", "labels", "k")
