"""Self-describing JSON messages: ``{"schema": ..., "payload": ...}``.

Encoding derives the schema from the DataFrame's own type once, on the
driver, and writes it as a constant; each row only pays for ``to_json``.
Decoding reads the embedded schemas: one aggregate finds every field that any
of them names, these become one ``StructType``, and the values are parsed once
with it. A stream must be given the schema.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.times import utc_text
from changeloom.operators.cdc import parsed_envelope, value_text

# Connect type names for Spark types.
_TO_CONNECT = {
    T.StringType: "string",
    T.IntegerType: "int32",
    T.LongType: "int64",
    T.ShortType: "int16",
    T.ByteType: "int8",
    T.FloatType: "float",
    T.DoubleType: "double",
    T.BooleanType: "boolean",
    T.TimestampType: "string",
    T.DateType: "string",
}

# Spark types for Connect type names.
_FROM_CONNECT = {
    "string": T.StringType(),
    "int8": T.ByteType(),
    "int16": T.ShortType(),
    "int32": T.IntegerType(),
    "int64": T.LongType(),
    "float": T.FloatType(),
    "float32": T.FloatType(),
    "double": T.DoubleType(),
    "float64": T.DoubleType(),
    "boolean": T.BooleanType(),
    "bytes": T.StringType(),
}


def connect_schema(schema: T.StructType, name: str) -> dict:
    """The Connect schema of a flat row type; every field optional."""
    fields = []
    for f in schema.fields:
        kind = _TO_CONNECT.get(type(f.dataType))
        if kind is None:
            raise TypeError(f"column {f.name} has type {f.dataType.simpleString()}, which has no Connect type")
        fields.append({"type": kind, "optional": True, "field": f.name})
    return {"type": "struct", "fields": fields, "optional": False, "name": name}


def encode_rows(df: DataFrame, name: str, keep: list[str] | None = None) -> DataFrame:
    """Wrap each row as ``{"schema", "payload"}`` text in column ``value``.

    Timestamps become text ``yyyy-MM-dd HH:mm:ss[.fraction]`` (no trailing
    zeros) in UTC; null columns are left out of the
    payload. ``keep`` names columns to carry next to ``value``.
    """
    schema_text = json.dumps(connect_schema(df.schema, name), separators=(",", ":"))
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = utc_text(c)
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    payload = F.to_json(F.struct(*cols))
    value = F.concat(F.lit('{"schema":' + schema_text + ',"payload":'), payload, F.lit("}"))
    return df.select(*(keep or []), value.alias("value"))


_AFTER_FIELDS = T.StructType(
    [
        T.StructField(
            "schema",
            T.StructType(
                [
                    T.StructField(
                        "fields",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("field", T.StringType()),
                                    T.StructField(
                                        "fields",
                                        T.ArrayType(
                                            T.StructType(
                                                [
                                                    T.StructField("type", T.StringType()),
                                                    T.StructField("field", T.StringType()),
                                                ]
                                            )
                                        ),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)


def embedded_fields(records: DataFrame, member: str = "after") -> DataFrame:
    """Fields that the embedded schemas give one envelope member: field, types, position.

    One row per field name over all schema versions, so the result is as small
    as the table is wide, however many schema versions there are.
    """
    parsed = records.where(F.col("value").isNotNull()).select(F.from_json(value_text(), _AFTER_FIELDS).alias("m"))
    member_fields = F.filter(F.col("m.schema.fields"), lambda f: f["field"] == member)
    fields = parsed.select(F.posexplode(F.get(member_fields, F.lit(0))["fields"]).alias("position", "f"))
    return fields.groupBy(F.col("f.field").alias("field")).agg(
        F.collect_set("f.type").alias("types"), F.max("position").alias("position")
    )


def embedded_row_type(records: DataFrame) -> T.StructType:
    """The row type that holds every embedded schema: all fields, by position.

    A field whose type differs between schema versions is read as text.
    """
    rows = embedded_fields(records).orderBy("position", "field").collect()
    kinds = [(r["field"], r["types"][0] if len(r["types"]) == 1 else "string") for r in rows]
    return T.StructType([T.StructField(name, _FROM_CONNECT.get(kind, T.StringType())) for name, kind in kinds])


def decode_envelopes(records: DataFrame, row_type: T.StructType | None = None) -> DataFrame:
    """Typed columns of valid change messages, using the schemas they carry.

    Columns: partition, offset, op, source_ts_ms, source_lsn, snapshot, then the
    after-image fields of the union row type (null where a message's schema
    lacks them, and for deletes).
    """
    if row_type is None:
        if records.isStreaming:
            raise ValueError("a stream must be decoded with an explicit row type")
        row_type = embedded_row_type(records)
    parsed = parse_with_type(records, row_type)
    return parsed.select(
        "partition",
        "offset",
        F.col("env.payload.op").alias("op"),
        F.col("env.payload.source.ts_ms").alias("source_ts_ms"),
        F.col("env.payload.source.lsn").alias("source_lsn"),
        F.col("env.payload.source.snapshot").alias("snapshot"),
        *[F.col(f"env.payload.after.`{f.name}`").alias(f.name) for f in row_type.fields],
    )


def parse_with_type(records: DataFrame, row_type: T.StructType) -> DataFrame:
    """Valid records parsed with ``row_type`` as the after-image struct."""
    kept = F.filter(parsed_envelope(row_type), lambda e: e["payload"].isNotNull())
    return records.select("topic", "partition", "offset", "timestamp", F.explode(kept).alias("env"))
