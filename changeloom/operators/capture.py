"""Change capture from table versions, snapshot events, routing and encoding.

Log tailing is replaced by a diff of two versions of a table. Only keys and row
digests are compared; whole rows are read for the keys that differ. Changes between
the versions collapse to one event per key.
Events are structs (``before``/``after`` row images with lower-case field
names) until they are rendered as JSON.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.schemas import SOURCE_STRUCT, RowLayout

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def wire_image(layout: RowLayout, prefix: str | None = None) -> Column:
    """A row as its wire image: lower-case names, dates as day numbers."""
    fields = []
    for name, kind in layout.columns:
        c = F.col(f"{prefix}.{name}") if prefix else F.col(name)
        if kind == "date":
            c = F.unix_date(c)
        fields.append(c.alias(name.lower()))
    return F.struct(*fields)


def image_json(image: Column) -> Column:
    """A row image as a JSON object with null members kept."""
    return F.to_json(image, JSON_KEEP_NULLS)


def version(snapshots: DataFrame, number: int, layout: RowLayout) -> DataFrame:
    """The rows of one table version (``snapshot_no``), with the layout's columns."""
    return snapshots.where(F.col("snapshot_no") == number).select(*layout.names)


def capture_events(old: DataFrame, new: DataFrame, layout: RowLayout) -> DataFrame:
    """Insert, update and delete events that turn ``old`` into ``new``.

    One row per key whose rows differ: ``c`` only in new, ``d`` only in old,
    ``u`` when any other column differs (null-safe, exact). Columns: the key,
    ``op``, and ``before``/``after`` wire images (null for ``c``/``d``).
    """
    key = layout.key
    changed = changed_keys(old, new, layout)
    image = wire_image(layout)
    sides = old.select(key, image.alias("image"), F.lit(True).alias("is_old")).unionByName(
        new.select(key, image.alias("image"), F.lit(False).alias("is_old")))
    whole = sides.join(changed, key, "left_semi").groupBy(key).agg(
        F.any_value(F.when(F.col("is_old"), F.col("image")), True).alias("before"),
        F.any_value(F.when(~F.col("is_old"), F.col("image")), True).alias("after"))
    op = F.when(F.col("before").isNull(), F.lit("c")).when(F.col("after").isNull(), F.lit("d")).otherwise(F.lit("u"))
    return whole.select(key, op.alias("op"), "before", "after")


def changed_keys(old: DataFrame, new: DataFrame, layout: RowLayout) -> DataFrame:
    """Keys whose row is in one version only or differs between them.

    A row is compared by its 256-bit digest, so rows without a change are
    shuffled as key and digest only.
    """
    digest = F.unhex(F.sha2(image_json(wire_image(layout)), 256))
    rows = old.select(layout.key, digest.alias("old"), F.lit(None).cast("binary").alias("new")).unionByName(
        new.select(layout.key, F.lit(None).cast("binary").alias("old"), digest.alias("new")))
    both = rows.groupBy(layout.key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(layout.key)


def events_as_json(events: DataFrame, layout: RowLayout) -> DataFrame:
    """Render ``before`` and ``after`` of events as JSON objects (nulls kept)."""
    return events.select(
        layout.key,
        "op",
        F.when(F.col("before").isNotNull(), image_json(F.col("before"))).alias("before"),
        F.when(F.col("after").isNotNull(), image_json(F.col("after"))).alias("after"),
    )


def apply_events(old: DataFrame, events: DataFrame, layout: RowLayout) -> DataFrame:
    """Apply change events to a table version (the inverse of ``capture_events``)."""
    key = layout.key
    changed = events.select(key, "op", "after")
    kept = old.join(changed.select(key), key, "left_anti")
    upserts = changed.where(F.col("op") != "d").select(
        *[(F.date_from_unix_date(F.col(f"after.{n.lower()}")) if k == "date" else F.col(f"after.{n.lower()}")).alias(n)
          for n, k in layout.columns]
    )
    return kept.unionByName(upserts)


def snapshot_events(current: DataFrame, layout: RowLayout) -> DataFrame:
    """Every row of the current table as a snapshot-read event (``op`` r).

    ``snapshot`` is ``true`` except for exactly one row, ``last``: the row with
    the greatest key, found with a scalar subquery rather than a global sort.
    """
    key = layout.key
    last_key = current.select(F.max(key)).scalar()
    snap = F.when(F.col(key) == last_key, F.lit("last")).otherwise(F.lit("true"))
    return current.select(
        key,
        F.lit("r").alias("op"),
        F.lit(None).cast("string").alias("before"),
        image_json(wire_image(layout)).alias("after"),
        snap.alias("snapshot"),
    )


def tag_events(events: DataFrame, schema: str, table: str, layout: RowLayout) -> DataFrame:
    """Tag events with their source schema and table; ``record_key`` is the key as text."""
    return events.select(
        F.lit(schema).alias("schema_name"),
        F.lit(table).alias("table_name"),
        F.col(layout.key).cast("string").alias("record_key"),
        *[c for c in events.columns],
    )


def route(events: DataFrame, include: list[str], server: str) -> DataFrame:
    """Keep events whose ``schema.table`` is listed (exact, case-sensitive).

    ``topic`` is ``server.schema.table``.
    """
    qualified = F.concat_ws(".", F.col("schema_name"), F.col("table_name"))
    kept = events.where(qualified.isin(list(include)))
    return kept.withColumn("topic", F.concat_ws(".", F.lit(server), F.col("schema_name"), F.col("table_name")))


def _connect_struct(fields: list[dict], name: str, field: str, optional: bool) -> dict:
    return {"type": "struct", "fields": fields, "optional": optional, "name": name, "field": field}


def change_value_schema(layout: RowLayout, server: str, schema: str = "public") -> dict:
    """The Connect schema of a change message value for a layout."""
    prefix = f"{server}.{schema}.{layout.table}"
    row = layout.connect_fields()
    return {
        "type": "struct",
        "fields": [
            _connect_struct(row, f"{prefix}.Value", "before", True),
            _connect_struct(row, f"{prefix}.Value", "after", True),
            {"type": "string", "optional": False, "field": "op"},
            {"type": "int64", "optional": True, "field": "ts_ms"},
        ],
        "optional": False,
        "name": f"{prefix}.Envelope",
    }


def encode_changes(events: DataFrame, layout: RowLayout, server: str, ts_ms: int | Column | None = None,
                   schema: str = "public") -> DataFrame:
    """Serialise events as broker messages.

    ``key`` is the JSON object of the key without a schema; ``value`` is
    ``{"schema": ..., "payload": {before, after, op, ts_ms}}`` with every row
    field present and nulls written as JSON null. The schema text is a
    constant of the plan, so it costs one string concatenation per row.
    """
    if ts_ms is None:
        ts_ms = F.unix_millis(F.current_timestamp())
    elif isinstance(ts_ms, int):
        ts_ms = F.lit(ts_ms).cast("bigint")
    schema_text = json.dumps(change_value_schema(layout, server, schema), separators=(",", ":"))
    payload = F.to_json(F.struct("before", "after", "op", ts_ms.alias("ts_ms")), JSON_KEEP_NULLS)
    key_json = F.to_json(F.struct(F.col(layout.key).alias(layout.key.lower())))
    value = F.concat(F.lit('{"schema":' + schema_text + ',"payload":'), payload, F.lit("}"))
    return events.select(layout.key, key_json.alias("key"), value.alias("value"))


def decode_own_changes(messages: DataFrame, layout: RowLayout) -> DataFrame:
    """Read messages written by ``encode_changes`` back into events."""
    row = layout.wire_struct()
    payload = F.from_json(
        "value",
        f"struct<payload:struct<before:{row.simpleString()},after:{row.simpleString()},op:string,ts_ms:bigint>>",
    )
    return messages.select(layout.key, payload.alias("m")).select(
        layout.key, F.col("m.payload.op").alias("op"), F.col("m.payload.before").alias("before"),
        F.col("m.payload.after").alias("after")
    )


SOURCE_FIELDS = [f.name for f in SOURCE_STRUCT.fields]
