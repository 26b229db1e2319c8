"""Token sequences in length-delimited binary record files with an offset index.

A record file is a row of frames:

    length of the payload   8 bytes, little-endian
    masked CRC-32 of these  4 bytes
    payload                 key (8 bytes, signed), bytes an id takes (1 byte: 2 or 4), ids
    masked CRC-32 of it     4 bytes
    line feed               1 byte

A masked checksum is rotated and shifted by a constant, so that the checksum
of data that holds checksums stays meaningful.  The index (Parquet, beside
the files) has each record's file, offset and length, and how many ids come
before it, so that records can be fetched in any order.

Spark writes the frames through its own text writer, one frame a line: any
store that Spark writes will do, and a lost task leaves nothing behind.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import map_batches, read, shared_folder, texts_of
from .token_ids import TokenIds

MASK = 0xA282EAD8
FILE_BYTES = 256 << 20  # text for one file; a file is read back whole, which Spark can do up to 2 GB
INDEX = "file int, path string, offset long, length long, key long, n_ids long, start long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(key: int, ids: np.ndarray, width: int) -> bytes:
    """A record without its line feed."""
    payload = struct.pack("<qB", key, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def read_frame(data: memoryview, at: int) -> tuple[int, np.ndarray, int]:
    """Key and ids of the record at `at`, and where the next one starts.  Raises on damage."""
    length, crc = struct.unpack_from("<QI", data, at)
    if masked_crc(data[at:at + 8]) != crc:
        raise ValueError(f"damaged record length at byte {at}")
    payload = data[at + 12:at + 12 + length]
    if len(payload) != length or struct.unpack_from("<I", data, at + 12 + length)[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {at}")
    key, width = struct.unpack_from("<qB", payload)
    return key, np.frombuffer(payload[9:], f"<u{width}"), at + length + 17


def frames(data: bytes) -> Iterator[tuple[int, int, np.ndarray, int]]:
    """(offset, key, ids, offset of the next) for every record of a file."""
    view, at = memoryview(data), 0
    while at < len(data):
        key, ids, end = read_frame(view, at)
        yield at, key, ids, end
        at = end


def in_order(docs: DataFrame, file_bytes: int) -> DataFrame:
    """(doc_id, text) sorted into partitions by doc_id, of about `file_bytes` of text at most."""
    rows = docs.select("doc_id", "text")
    needed = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // file_bytes)
    usual = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(needed, "doc_id") if needed > usual else rows.repartitionByRange("doc_id")
    return ranged.sortWithinPartitions("doc_id")


def write_records(docs: DataFrame, folder: str, path: str, end_id: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write the token ids of `docs` (doc_id, text) to record files in ascending doc_id order, then the index.

    Every document ends with `end_id`; a NULL text has no other id.  Repeated
    rows give repeated records, and an empty table an empty index.  Other
    columns of `docs` may have any names.
    """
    def make():
        tokens = TokenIds(path)
        width = 2 if tokens.size <= 1 << 16 else 4

        def step(batch):
            made = [frame(key, np.append(tokens.encode(text), np.uint32(end_id)), width)
                    for key, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)))]
            return pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["frame"])
        return step

    # The cast keeps the bytes as they are.
    map_batches(in_order(docs, file_bytes), "frame binary", make).select(F.col("frame").cast("string")).write.text(f"{folder}/records")
    index_records(docs.sparkSession, folder).write.parquet(f"{folder}/index")


def record_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, path, content) of the record files; their numbers follow the order of the records."""
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int")
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
            .select(number.alias("file"), "path", "content"))


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index of the record files in `folder`."""
    def make():
        def step(batch):
            file, path, offset, length, key, n_ids, start = ([] for _ in range(7))
            for number, name, data in zip(*(c.to_pylist() for c in batch.columns)):
                before = 0
                for at, k, ids, end in frames(data):
                    file.append(number), path.append(name), offset.append(at), length.append(end - at)
                    key.append(k), n_ids.append(len(ids)), start.append(before)
                    before += len(ids)
            return pa.RecordBatch.from_arrays([pa.array(file, pa.int32()), pa.array(path, pa.string()), *(pa.array(x, pa.int64()) for x in (offset, length, key, n_ids, start))],
                                              ["file", "path", "offset", "length", "key", "n_ids", "start"])
        return step

    rows = settle_index(map_batches(record_files(spark, folder), INDEX, make), folder)
    files = rows.groupBy("file").agg(F.sum("n_ids").alias("ids"))
    # One row for each file.
    before = files.select("file", F.coalesce(F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(before), "file").withColumn("start", F.col("before") + F.col("start")).drop("before")


def settle_index(rows: DataFrame, folder: str) -> DataFrame:
    """The index with starts counted in each file alone."""
    rows.write.parquet(f"{folder}/file_index")
    return rows.sparkSession.read.schema(INDEX).parquet(f"{folder}/file_index")


def read_records(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    """(file, offset, key, ids) of all records, checked; ids are packed little-endian unsigned 32-bit integers.

    Without a seed, rows come in the order of the files.  With one, files are
    dealt out at random and the records of each are fetched by the index in
    random order.
    """
    files = record_files(spark, folder)
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    if seed is None:
        wanted = files.withColumn("offsets", F.lit(None).cast("array<long>"))
    else:  # a file's offsets are fewer than its bytes
        order = F.sort_array(F.collect_list(F.struct(F.xxhash64(F.lit(seed), "offset", "file").alias("at"), "offset")))
        wanted = (files.join(index.groupBy("file").agg(order.getField("offset").alias("offsets")), "file")
                  .select("file", "path", "content", "offsets").orderBy(F.xxhash64(F.lit(seed), "file")))

    def make():
        def step(batch):
            file, offset, key, packed = [], [], [], []
            for number, data, offsets in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                view = memoryview(data)
                found = frames(data) if offsets is None else ((at, *read_frame(view, at)) for at in offsets)
                for at, k, ids, _ in found:
                    file.append(number), offset.append(at), key.append(k), packed.append(ids.astype("<u4").tobytes())
            return pa.RecordBatch.from_arrays([pa.array(file, pa.int32()), pa.array(offset, pa.int64()), pa.array(key, pa.int64()), pa.array(packed, pa.binary())],
                                              ["file", "offset", "key", "ids"])
        return step

    return map_batches(wanted, "file int, offset long, key long, ids binary", make)


def document_records(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write all documents to record files, read them back, and return a digest of each record."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = shared_folder(spark, "records")
    write_records(read(spark, root, "documents"), folder, path)
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    digests = read_records(spark, folder).select("file", "offset", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                                 F.crc32("ids").alias("ids_crc32"), F.col("key").alias("doc_id"))
    return digests.join(index.select("file", "offset", "start"), ["file", "offset"]).select("doc_id", "start", "n_tokens", "ids_crc32")
