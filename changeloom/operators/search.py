"""Search documents from broker records, and the two searches run against them.

A document is ``_index``, ``_id`` and ``_source`` (JSON text). Record
documents take their id from topic, partition and offset, so a replayed record
yields the same id and later changes of one key never overwrite earlier ones.
Searches return the top hits with ``orderBy(...).limit(n)`` (a per-partition
top-n merged once) and the capped total as a scalar subquery.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.cdc import dedup_records

# ``schema`` is only checked to be an object: a one-field struct is non-null
# exactly for objects, without copying the several-KB schema text per record.
_MESSAGES = "m array<struct<schema:struct<type:string>,payload:string>>"

TOTAL_CAP = 10000

TOMBSTONE, MALFORMED = "tombstone", "not a schema-and-payload JSON object"


def _is_object(text: Column) -> Column:
    return F.coalesce(F.startswith(F.ltrim(text), F.lit("{")), F.lit(False))


def record_documents(records: DataFrame, index: Column | None = None) -> DataFrame:
    """One row per distinct (topic, partition, offset): its document, or why it has none; see ``record_rows``."""
    return dedup_records(record_rows(records, index))


def record_rows(records: DataFrame, index: Column | None = None) -> DataFrame:
    """The document of each record, or why it has none. Works on a stream as on a batch.

    Columns: topic, partition, offset, ``_index``, ``_id``, ``_source``, ``rejected``
    (null for documents). A record is valid when its value is exactly one JSON
    object, in valid UTF-8, with an object ``schema`` and an object ``payload``.
    Tombstones and malformed values are reported, never raised.
    """
    raw = F.col("value").cast("string")
    listed = F.concat(F.lit('{"m":['), F.when(F.is_valid_utf8(raw), raw), F.lit("]}"))
    found = F.from_json(listed, _MESSAGES, {"allowSingleQuotes": "false"})["m"]
    parsed = records.select(
        "topic", "partition", "offset", F.col("value").isNull().alias("empty"), F.explode(F.array(found)).alias("m")
    )
    only = F.when(F.size("m") == 1, F.get("m", F.lit(0)))
    ok = only["schema"].isNotNull() & _is_object(only["payload"])
    reason = F.when(F.col("empty"), F.lit(TOMBSTONE)).when(
        ~F.coalesce(ok, F.lit(False)), F.lit(MALFORMED))
    doc_id = F.concat_ws("+", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return parsed.select(
        "topic", "partition", "offset", (index if index is not None else F.col("topic")).alias("_index"),
        doc_id.alias("_id"), F.when(ok, only["payload"]).alias("_source"), reason.alias("rejected"),
    )


COUNTS = "topic string, documents long, tombstones long, malformed long"


def counted(rows: DataFrame, topics: list[str]) -> tuple[DataFrame, Observation]:
    """``record_rows`` rows that count themselves per topic while they are written; see ``counts``."""
    seen = Observation()
    kinds = {"documents": F.col("rejected").isNull(), "tombstones": F.col("rejected") == TOMBSTONE,
             "malformed": F.col("rejected") == MALFORMED}
    metrics = [F.count_if((F.col("topic") == topic) & is_kind).alias(f"{kind} {topic}")
               for topic in topics for kind, is_kind in kinds.items()]
    return rows.observe(seen, *metrics), seen


def counts(spark: SparkSession, seen: Observation, topics: list[str]) -> DataFrame:
    """Documents, tombstones and malformed records of each topic, once the counted rows were written."""
    found = seen.get
    rows = [(topic, *[found[f"{kind} {topic}"] for kind in ("documents", "tombstones", "malformed")]) for topic in topics]
    return spark.createDataFrame(rows, COUNTS)


def documents(rows: DataFrame) -> DataFrame:
    """The documents among ``record_documents`` rows."""
    return rows.where(F.col("rejected").isNull()).select("_index", "_id", "_source")


def rejects(rows: DataFrame) -> DataFrame:
    """The rejected records among ``record_documents`` rows, with a reason."""
    return rows.where(F.col("rejected").isNotNull()).select("topic", "partition", "offset", F.col("rejected").alias("reason"))


def pattern_regex(pattern: str) -> str:
    """An index pattern (``*`` matches any text) as an anchored, case-sensitive regex."""
    return "^" + ".*".join(re.escape(p) for p in pattern.split("*")) + "$"


def matching(docs: DataFrame, pattern: str) -> DataFrame:
    return docs.where(F.col("_index").rlike(pattern_regex(pattern)))


def with_total(hits: DataFrame, matches: DataFrame, cap: int = TOTAL_CAP) -> DataFrame:
    """Add ``total`` = min(n, cap) and ``relation`` (``gte`` above the cap)."""
    n = matches.select(F.count("*")).scalar()
    return hits.withColumn("total", F.least(n, F.lit(cap)).cast("bigint")).withColumn(
        "relation", F.when(n > cap, F.lit("gte")).otherwise(F.lit("eq"))
    )


def preview(docs: DataFrame, pattern: str, size: int = 10) -> DataFrame:
    """Match-all over an index pattern: the ``size`` smallest ids, score 1, capped total."""
    found = matching(docs, pattern)
    hits = found.orderBy("_id").limit(size).select("_index", "_id", F.lit(1.0).alias("_score"))
    return with_total(hits, found)


def word_regex(word: str) -> str:
    """Whole-token, case-insensitive match; tokens are runs of Unicode letters and digits."""
    return r"(?iu)(?<![\p{L}\p{N}])" + re.escape(word) + r"(?![\p{L}\p{N}])"


def search_word(docs: DataFrame, pattern: str, word: str, size: int = 10) -> DataFrame:
    """Documents whose message holds ``word`` as a token; newest ``size`` hits, capped total."""
    src = F.from_json("_source", "struct<`@timestamp`:string,message:string>")
    found = matching(docs, pattern).select("_index", "_id", src.alias("s")).select(
        "_index", "_id", F.col("s.message").alias("message"), F.to_timestamp(F.col("s.`@timestamp`")).alias("ts")
    ).where(F.col("message").rlike(word_regex(word)))
    hits = found.orderBy(F.col("ts").desc(), F.col("_id").asc()).limit(size).select("_index", "_id", "message")
    return with_total(hits, found)
