"""Row layouts, the broker transport schema and the change-event envelope.

A ``RowLayout`` names the columns of a captured source table in their output
letter case, their Spark types and their key. The wire carries the same fields
in lower case; dates travel as days since 1970-01-01.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
}

# Connect schema type names for each Spark type name (used when a schema is
# written into a message); dates are int32 day numbers on the wire.
_CONNECT_TYPES = {
    "string": "string",
    "int": "int32",
    "bigint": "int64",
    "date": "int32",
    "boolean": "boolean",
    "float": "float",
    "double": "double",
    "timestamp": "string",
}


@dataclass(frozen=True)
class RowLayout:
    """Columns of one captured table: (name, type) pairs in order, plus the key."""

    table: str
    columns: tuple[tuple[str, str], ...]
    key: str

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    def spark_type(self, name: str) -> T.DataType:
        return _TYPES[dict(self.columns)[name]]

    def wire_struct(self, strict_text: bool = False) -> T.StructType:
        """The row image as it travels: lower-case names, dates as int days.

        With ``strict_text``, text fields are read as variants, which keep the
        JSON kind: a plain text type would turn numbers and objects into text.
        """
        fields = []
        for name, kind in self.columns:
            wire_type = _TYPES["int" if kind == "date" else kind]
            if strict_text and kind == "string":
                wire_type = T.VariantType()
            fields.append(T.StructField(name.lower(), wire_type, True))
        return T.StructType(fields)

    def connect_fields(self, key_optional: bool = False) -> list[dict]:
        """Connect schema fields of the row image (lower-case names)."""
        out = []
        for name, kind in self.columns:
            field = {"type": _CONNECT_TYPES[kind], "optional": key_optional or name != self.key, "field": name.lower()}
            out.append(field)
        return out


# The customer table as the churn job reads it (21 columns in table order).
CUSTOMER = RowLayout(
    table="person_churn_history",
    columns=(
        ("customerID", "string"),
        ("gender", "string"),
        ("SeniorCitizen", "int"),
        ("Partner", "string"),
        ("Dependents", "string"),
        ("tenure", "int"),
        ("PhoneService", "string"),
        ("MultipleLines", "string"),
        ("InternetService", "string"),
        ("OnlineSecurity", "string"),
        ("OnlineBackup", "string"),
        ("DeviceProtection", "string"),
        ("TechSupport", "string"),
        ("StreamingTV", "string"),
        ("StreamingMovies", "string"),
        ("Contract", "string"),
        ("PaperlessBilling", "string"),
        ("PaymentMethod", "string"),
        ("MonthlyCharges", "int"),
        ("TotalCharges", "int"),
        ("Churn", "string"),
    ),
    key="customerID",
)

# The identity table (6 columns).
IDENTITY = RowLayout(
    table="person_identity",
    columns=(
        ("id", "int"),
        ("login_date", "date"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("address", "string"),
        ("active", "boolean"),
    ),
    key="id",
)

# Columns that a history table adds after the row columns.
HISTORY_TAIL = (
    ("previous_data", "string"),
    ("operation", "string"),
    ("ts_ms", "bigint"),
    ("recorded_ts", "timestamp"),
)

# Score columns of the scored history, placed between the row and the tail.
SCORE_COLUMNS = (
    ("Prediction", "string"),
    ("ProbabilityNo", "float"),
    ("ProbabilityYes", "float"),
)

# The seven columns of Spark's broker (Kafka) source.
TRANSPORT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

SOURCE_STRUCT = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("xmin", T.LongType()),
    ]
)

CORRUPT_COLUMN = "_corrupt_value"


def envelope_schema(after: T.StructType | None) -> T.StructType:
    """Schema to parse a change message with: only ``payload`` is read.

    ``before`` is kept as raw JSON text; ``after`` is parsed into ``after``
    (or also kept as text when no row type is given). The value is read as the
    only element of the list ``m``, so that text after the document is an
    error. A malformed value shows in ``_corrupt_value``.
    """
    payload = T.StructType(
        [
            T.StructField("before", T.StringType()),
            T.StructField("after", after if after is not None else T.StringType()),
            T.StructField("source", SOURCE_STRUCT),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("transaction", T.StringType()),
        ]
    )
    message = T.StructType([T.StructField("payload", payload)])
    return T.StructType([T.StructField("m", T.ArrayType(message)), T.StructField(CORRUPT_COLUMN, T.StringType())])


def history_columns(layout: RowLayout, scored: bool = False) -> list[tuple[str, str]]:
    """Columns of the captured-history table of a layout, in order."""
    cols = list(layout.columns)
    if scored:
        cols += list(SCORE_COLUMNS)
    return cols + list(HISTORY_TAIL)


def topic_name(server: str, schema: str, table: str) -> str:
    return f"{server}.{schema}.{table}"


CHURN_TOPIC = topic_name("cdcsrv", "public", CUSTOMER.table)
IDENTITY_TOPIC = topic_name("cdcsrv", "public", IDENTITY.table)
SCORED_TOPIC = "person_churn_history_predicted"
