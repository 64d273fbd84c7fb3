"""Decoding captured change records into typed rows and history tables.

A change record is a broker record whose value is a JSON document
``{"schema": ..., "payload": {"before", "after", "source", "op", "ts_ms"}}``.
Every decode here parses the value once with ``from_json`` (only the
``payload`` member is read; the several-KB ``schema`` member is skipped by the
parser) and then projects struct fields, so the whole decode stays in one
codegen stage. Filters on the topic are applied before parsing, which lets
them reach the Parquet scan (or the broker subscription).

The same functions work on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from changeloom.schemas import CORRUPT_COLUMN, RowLayout, envelope_schema, history_columns


def value_text(col: str = "value") -> Column:
    """The record value as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(F.col(col).cast("string"))


def record_text(records: DataFrame) -> DataFrame:
    """Cast the binary key and value of each record to text (null stays null)."""
    return records.select(
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        value_text().alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def for_topics(records: DataFrame, topics: str | list[str] | None) -> DataFrame:
    """Keep the records of one topic or a list of topics (None keeps all)."""
    if topics is None:
        return records
    if isinstance(topics, str):
        return records.where(F.col("topic") == topics)
    return records.where(F.col("topic").isin(list(topics)))


def parsed_envelope(after: DataType | None) -> Column:
    """The parsed ``value`` as a one-element list of (payload, corrupt text).

    ``payload`` is null unless the value is exactly one valid JSON document, in
    valid UTF-8, with an object member ``payload``. The list lets callers
    ``explode`` it: a filter on a plain parsed column would be pushed below the
    projection and parse every value a second time.
    """
    raw = F.col("value").cast("string")
    # formatting replaces what is not UTF-8; comparing whole texts is faster than is_valid_utf8, which looks at single bytes
    valid = F.format_string("%s", raw) == raw
    listed = F.concat(F.lit('{"m":['), F.when(valid, raw), F.lit("]}"))
    parsed = F.from_json(listed, envelope_schema(after),
                         {"columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"})

    def only_message(p: Column) -> Column:
        single = F.size(p["m"]) == 1
        return F.struct(
            F.when(single, F.get(p["m"], F.lit(0))["payload"]).alias("payload"),
            F.when(single, p[CORRUPT_COLUMN]).otherwise(F.lit("")).alias(CORRUPT_COLUMN),
        )

    return F.transform(F.array(parsed), only_message)


def parsed_rows(layout: RowLayout) -> Column:
    """``parsed_envelope`` with the layout's typed row as ``payload.after``.

    A value of the wrong JSON kind (a number or an object in a text field) is
    null. Texts are taken from their variants here and not in a projection
    of the parsed column: with that code, a projection that goes on to score the rows
    grows too large for the JVM to compile and runs interpreted.
    """

    def field(after: Column, name: str, kind: str) -> Column:
        c = after[name]
        return F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string")) if kind == "string" else c

    def typed(env: Column) -> Column:
        after = env["payload"]["after"]
        row = F.struct(*[field(after, name.lower(), kind).alias(name.lower()) for name, kind in layout.columns])
        return env.withField("payload", env["payload"].withField("after", F.when(after.isNotNull(), row)))

    return F.transform(parsed_envelope(layout.wire_struct(strict_text=True)), typed)


def parse_changes(records: DataFrame, layout: RowLayout | None = None, only_valid: bool = False) -> DataFrame:
    """Add column ``env`` (the parsed payload) to the transport columns.

    With a layout, ``env.payload.after`` is a typed struct of its wire fields;
    without, it is JSON text. ``env.payload`` is null
    for tombstones and for values that are not JSON objects with an object
    member ``payload``; ``only_valid`` drops these rows.
    """
    env = parsed_rows(layout) if layout is not None else parsed_envelope(None)
    if only_valid:
        env = F.filter(env, lambda e: e["payload"].isNotNull())
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    return records.select(*cols, F.explode(env).alias("env"))


def valid_changes(records: DataFrame, layout: RowLayout | None = None) -> DataFrame:
    """Parsed rows whose value decoded to a payload object."""
    return parse_changes(records, layout, only_valid=True)


def _key_from_before(layout: RowLayout) -> Column:
    text = F.get_json_object(F.col("env.payload.before"), f"$.{layout.key.lower()}")
    return text.try_cast(layout.spark_type(layout.key))


def row_columns(layout: RowLayout, key_from_before: bool = True) -> list[Column]:
    """The layout's columns from ``payload.after`` in their output case.

    Dates are read as days since 1970-01-01. With ``key_from_before``, a change
    without an after image (a delete) takes its key from the before image and
    leaves the other columns null.
    """
    after = F.col("env.payload.after")
    cols = []
    for name, kind in layout.columns:
        c = after[name.lower()]
        if kind == "date":
            c = F.date_from_unix_date(c)
        if key_from_before and name == layout.key:
            c = F.when(after.isNull(), _key_from_before(layout)).otherwise(c)
        cols.append(c.alias(name))
    return cols


def history_tail() -> list[Column]:
    """previous_data, operation, ts_ms (the envelope time) and recorded_ts."""
    return [
        F.col("env.payload.before").alias("previous_data"),
        F.col("env.payload.op").alias("operation"),
        F.col("env.payload.ts_ms").alias("ts_ms"),
        F.col("timestamp").alias("recorded_ts"),
    ]


def change_history(records: DataFrame, layout: RowLayout, topic: str | None) -> DataFrame:
    """One history row per valid record of the topic, replays included.

    Columns: the layout's row columns, then previous_data, operation, ts_ms and
    recorded_ts. Tombstones and unparsable values give no row.
    """
    parsed = valid_changes(for_topics(records, topic), layout)
    return parsed.select(*row_columns(layout), *history_tail())


def after_image(records: DataFrame, layout: RowLayout, topic: str | None) -> DataFrame:
    """The after image of every record of the topic, keyed by partition and offset.

    Tombstones, unparsable values and deletes give null row columns.
    """
    parsed = parse_changes(for_topics(records, topic), layout)
    return parsed.select("partition", "offset", *row_columns(layout, key_from_before=False))


def before_image(records: DataFrame, topics: str | list[str] | None = None) -> DataFrame:
    """The before image of each valid record as JSON text (null when absent)."""
    parsed = valid_changes(for_topics(records, topics))
    return parsed.select("topic", "partition", "offset", F.col("env.payload.before").alias("previous_data"))


def change_metadata(records: DataFrame, topics: str | list[str] | None = None) -> DataFrame:
    """Operation, envelope processing time and broker time of each valid record.

    ``ts_ms_float`` is the 32-bit float form some history tables store.
    """
    parsed = valid_changes(for_topics(records, topics))
    return parsed.select(
        "topic",
        "partition",
        "offset",
        F.col("env.payload.op").alias("operation"),
        F.col("env.payload.ts_ms").alias("ts_ms"),
        F.col("env.payload.ts_ms").cast("float").alias("ts_ms_float"),
        F.col("timestamp").alias("recorded_ts"),
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Status of every record: ``ok``, ``tombstone`` or ``malformed``, with a reason.

    Keeps the raw value so that rejected records can be written to a
    quarantine table. Nothing raises: a bad record is only reported.
    """
    parsed = parse_changes(records)
    status = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("env.payload").isNull(), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    reason = (
        F.when(F.col("value").isNull() | F.col("env.payload").isNotNull(), F.lit(None).cast("string"))
        .when(~F.is_valid_utf8(F.col("value").cast("string")), F.lit("value is not valid UTF-8 JSON"))
        .when(F.col(f"env.{CORRUPT_COLUMN}").isNotNull(), F.lit("value is not valid JSON"))
        .otherwise(F.lit("value has no payload object"))
    )
    return parsed.select("topic", "partition", "offset", "timestamp", "key", "value", status.alias("status"), reason.alias("reason"))


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of one record are identical, so which copy survives does not
    matter. The aggregate has a map-side partial step, so a replayed hot
    partition is reduced before the shuffle.
    """
    return records.dropDuplicates(["topic", "partition", "offset"])


def dedup_records_stream(records: DataFrame, delay: str = "30 minutes") -> DataFrame:
    """Streaming de-duplication with state bounded by a watermark on broker time.

    Copies carry the same broker timestamp, so a copy arriving within
    ``delay`` of the watermark is dropped; state older than that is evicted.
    """
    return records.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])


def latest_per_key(records: DataFrame, layout: RowLayout, topic: str | None) -> DataFrame:
    """The deciding change per key: the valid change with the greatest source lsn.

    Output: the key, the row columns of that change's after image, last_lsn and
    last_op. Deletes are kept (last_op ``d``) so that states can be merged
    again; ``current_state`` drops them. ``max_by`` is a partial aggregate, so
    a key holding a large share of all changes is combined map-side before it
    is shuffled.
    """
    parsed = valid_changes(for_topics(records, topic), layout)
    rows = parsed.select(
        *row_columns(layout),
        F.col("env.payload.source.lsn").alias("last_lsn"),
        F.col("env.payload.op").alias("last_op"),
    )
    return merge_latest(rows, layout)


def merge_latest(rows: DataFrame, layout: RowLayout) -> DataFrame:
    """Fold rows of (row columns, last_lsn, last_op) to the greatest lsn per key."""
    others = [n for n in layout.names if n != layout.key] + ["last_lsn", "last_op"]
    latest = rows.groupBy(layout.key).agg(F.max_by(F.struct(*others), F.col("last_lsn")).alias("s"))
    return latest.select(layout.key, *[F.col(f"s.{n}").alias(n) for n in others])


def current_state(latest: DataFrame) -> DataFrame:
    """Present keys only: a key whose deciding change is a delete is absent."""
    return latest.where(F.col("last_op") != "d")


def capture_latency(records: DataFrame) -> DataFrame:
    """Delay from source commit to connector processing and to broker arrival.

    One row per distinct (topic, partition, offset) of valid records.
    """
    parsed = valid_changes(records)
    rows = parsed.select(
        "topic",
        "partition",
        "offset",
        F.col("env.payload.op").alias("op"),
        (F.col("env.payload.ts_ms") - F.col("env.payload.source.ts_ms")).alias("capture_ms"),
        (F.unix_millis(F.col("timestamp")) - F.col("env.payload.source.ts_ms")).alias("delivery_ms"),
        "timestamp",
    )
    return dedup_records(rows)


def latency_quantiles(latency: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 delivery delay per topic and hour of broker time.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across the shuffle, so a hot hour does not need its delays in one
    place. Rank error is at most n / accuracy.
    """
    rows = latency.where(F.col("delivery_ms").isNotNull()).withColumn("hour", F.date_trunc("hour", F.col("timestamp")))
    q = F.percentile_approx("delivery_ms", [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy("topic", "hour").agg(F.count("*").alias("changes"), q.alias("q"), F.max("delivery_ms").alias("max_ms"))
    return out.select(
        "topic",
        "hour",
        "changes",
        F.col("q")[0].alias("p50_ms"),
        F.col("q")[1].alias("p95_ms"),
        F.col("q")[2].alias("p99_ms"),
        "max_ms",
    )


def history_schema_names(layout: RowLayout, scored: bool = False) -> list[str]:
    return [n for n, _ in history_columns(layout, scored)]
