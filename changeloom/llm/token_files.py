"""Token ids as files of framed binary records, with an index for reads in any order.

A record is the byte length of its ids (unsigned 64-bit), a masked checksum of
that length, the ids (unsigned 16-bit) and a masked checksum of them; all numbers
are little-endian. Records follow each other in ascending id order, file after
file. The index, a Parquet table, gives each record's file and byte offset.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.llm.text import slices
from changeloom.llm.tokens import encoder, vocabulary_path

INDEX = "doc_id long, file int, record int, offset long, size long"
READ = "doc_id long, file int, record int, n_tokens long, ids_crc32 long, ids binary"


def masked(data: bytes | memoryview) -> int:
    """A checksum of data that may itself hold checksums."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: memoryview) -> bytes:
    """One record around the bytes of a document's ids."""
    length = struct.pack("<Q", len(ids))
    return b"".join([length, struct.pack("<I", masked(length)), ids, struct.pack("<I", masked(ids))])


def unframe(record: bytes | memoryview) -> memoryview:
    """The ids' bytes of one record, checked."""
    record = memoryview(record)
    length, check = struct.unpack("<QI", record[:12])
    ids = record[12:12 + length]
    if masked(record[:8]) != check or len(record) != length + 16 or masked(ids) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("damaged record")
    return ids


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, folder: str, id: str = "doc_id", text: str = "text",
                      vocabulary: str | None = None, files: int | None = None) -> None:
    """Encode and write all documents into ``folder``, a new folder that all executors can reach.

    Null texts count as empty; each document's ids end with the end id. Rows
    that repeat an id get a record each, null ids come first. ``files`` defaults
    to the session's shuffle partitions. A task that runs again replaces its
    file as a whole with equal content.
    """
    with open(vocabulary or vocabulary_path(), "rb") as file:
        content = file.read()
    if encoder(content).whole.get_vocab_size() > 1 << 16:
        raise ValueError("records hold 16-bit ids; this vocabulary has more")
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        number, record, offset = TaskContext.get().partitionId(), 0, 0
        store.create_dir(f"{root}/records")
        part = f"{root}/records/.{number:06d}-{uuid.uuid4().hex}"
        with store.open_output_stream(part) as out:
            for batch in batches:
                at = 0
                for texts in slices(batch.column(1)):
                    ids, bounds = encoder(content).encode(texts)
                    data = memoryview(ids.astype("<u2")).cast("B")
                    for a, b in zip(2 * bounds[:-1], 2 * bounds[1:]):
                        out.write(frame(data[a:b]))
                    sizes = 2 * np.diff(bounds) + 16
                    starts = offset + np.cumsum(sizes) - sizes
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[at:at + len(texts)], pa.array(np.full(len(texts), number, np.int32)),
                         pa.array(np.arange(record, record + len(texts), dtype=np.int32)), pa.array(starts),
                         pa.array(sizes)], names=["doc_id", "file", "record", "offset", "size"])
                    at, record, offset = at + len(texts), record + len(texts), offset + int(sizes.sum())
        store.move(part, f"{root}/records/{number:06d}")

    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """All records through the index: doc_id, start (ids of all records before), n_tokens, ids_crc32 and ids.

    ``ids`` (unsigned 32-bit, little-endian) is null unless asked for, and the
    checksum is taken over them. A damaged record is an error.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        opened, number = None, None
        for batch in batches:
            found = []
            for doc_id, file, record, offset, size in zip(*[c.to_pylist() for c in batch.columns]):
                if file != number:
                    opened, number = store.open_input_file(f"{root}/records/{file:06d}"), file
                ids = memoryview(np.frombuffer(unframe(opened.read_at(size, offset)), "<u2").astype("<u4")).cast("B")
                found.append((doc_id, file, record, len(ids) // 4, zlib.crc32(ids), bytes(ids) if with_ids else None))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)] if found else
                                             [pa.array([], k) for k in kinds],
                                             names=[c.split()[0] for c in READ.split(", ")])

    files = index.groupBy("file").agg((F.sum(F.col("size") - 16) / 2).cast("long").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    records = index.mapInArrow(read, READ).join(files, "file")
    return records.select("doc_id", (F.col("base") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
                          "n_tokens", "ids_crc32", "ids")
