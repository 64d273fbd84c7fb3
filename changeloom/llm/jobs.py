"""The operators applied to whole tables: each job takes a session and the tables' folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm import (chat_format, exact_copies, jaccard_join, language_id, packing, periodic_runs, quality_rules,
                            repeated_passages, sentence_pieces, source_mix, token_files, url_filter, vector_codes)
from changeloom.session import fresh_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return exact_copies.find_copies(_table(spark, folder, "documents"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations given as one row per turn, and read the result back."""
    log = conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    return chat_format.read_back(chat_format.render(chat_format.fold_events(log)))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words and more that occur earlier."""
    return repeated_passages.remove_repeats(_table(spark, folder, "documents"), with_text=False).drop("text")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from models of two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = language_id.fit_languages(docs.where(~held_out).select("lang", "text"))
    found = language_id.predict(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "known")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much the training mix takes of each document, in training order."""
    mix = source_mix.plan_mix(_table(spark, folder, "documents").select("doc_id", "text", "source")).select("doc_id", "mix.*")
    first = F.get("passes", 0)["position"]
    return mix.select("doc_id", "size", "source_size", "target", "taken", first.alias("position")).orderBy(
        F.asc_nulls_last("position"), "doc_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    judged, ledger = quality_rules.add_ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    entry = judged.select("doc_id", f"{ledger}.*")
    return entry.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        (~quality_rules.passes(F.col("failed"), "base")).alias("base_failed"),
                        quality_rules.passes(F.col("failed")).alias("kept"), "failed")


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to record files, and read them back."""
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path).drop("ids")


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with like 4-word sequences that each document belongs to."""
    return jaccard_join.join_similar(_table(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their address."""
    return url_filter.filter_urls(_table(spark, folder, "pages"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), with_ids=False).drop("ids")


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of eight two-digit entry numbers for every embedding, its error, and the error of its label."""
    codes, codebooks = vector_codes.compress(_table(spark, folder, "embeddings"), keep=["label"])
    components = ",".join(str(x) for book in codebooks for entry in book for x in entry)
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"))


def encode_sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    encoded = sentence_pieces.decode_ids(sentence_pieces.encode_texts(_table(spark, folder, "documents")))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def describe_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of documents (doc_id, text): their number, the longest one, and digests of all and of what is left."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                                 (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("top.length"), -F.col("top.period")
    return rows.select("doc_id", "n_runs", (-F.col("top.start")).alias("start"), length.alias("length"), period.alias("period"),
                       F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
