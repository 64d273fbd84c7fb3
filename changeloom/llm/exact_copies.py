"""Exact copies: documents whose texts are equal but for runs of white space.

Texts are grouped by a 128-bit hash *and* their bytes, so texts that merely
share a hash fall into different groups. The grouping combines copies before
the shuffle; a text that fills a third of the table costs one row per task.
Rows find their group again by hash and SHA-256, without moving texts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.text import SPACE


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def find_copies(docs: DataFrame, id: str = "doc_id", text: str = "text",
                hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest id among equal texts. Rows that repeat an id
    and its text are copies too: one of them is kept. Ids may be null; a null
    id is kept only where its whole group has no id. An empty table gives an
    empty result; other columns are ignored.
    """
    plain = docs.select(F.col(id).alias("doc_id"), normalised(F.col(text)).alias("body"))
    keyed = plain.select("doc_id", hashed(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256"))
    groups = (
        plain.groupBy(hashed(F.col("body")).alias("hash"), "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    same = keyed.groupBy("hash", "text_sha256", "doc_id").agg(F.count("*").alias("repeats"))
    return (
        same.join(groups, ["hash", "text_sha256"])
        .select("*", F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("nth"))
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256")
    )


def drop_copies(docs: DataFrame, id: str = "doc_id", text: str = "text",
                hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """The documents without copies: of equal texts, the whole row with the smallest id stays.

    Rows without an id give way to rows with one.
    """
    row, key, body = "row", "hash", "body"
    order = F.struct(F.col(id).isNull(), F.col(id))
    return (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(row), order.alias("order"),
                    normalised(F.col(text)).alias(body))
        .groupBy(hashed(F.col(body)).alias(key), body)
        .agg(F.min_by(row, "order").alias(row))
        .select(f"{row}.*")
    )
