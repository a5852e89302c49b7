"""Write token ids as binary records and read them back.

A shard file is a run of records.  Each holds, in little-endian order: the length of
its data (8 bytes) and that length's checksum (4), the data, the data's checksum (4) and a
newline.  The data is the document's id (8 bytes), the width of a token id (1 byte: 2 if the
vocabulary fits, else 4) and the token ids.  Checksums are CRC-32, rotated and offset ("masked") so that the
checksum of data that holds checksums stays meaningful.

Beside the shards lies an index, a Parquet table with the place of every record, so that a
training job can read records in any order without scanning.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowgauge.llm.encoding import text_encoder, vocabulary_size

HEAD = struct.Struct("<QI")
TAIL = struct.Struct("<I")
DOCUMENT = struct.Struct("<qB")
SHARD_BYTES = 32 * 1024 * 1024
BYTES_AT_ONCE = 512 * 1024


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return length + TAIL.pack(masked_checksum(length)) + data + TAIL.pack(masked_checksum(data)) + b"\n"


def unframe(content: bytes | memoryview, at: int = 0) -> tuple[bytes, int]:
    """The data of the record that begins at `at`, and where the next one begins."""
    length, check = HEAD.unpack_from(content, at)
    if masked_checksum(content[at:at + 8]) != check:
        raise ValueError(f"damaged record length at byte {at}")
    start = at + HEAD.size
    data = bytes(content[start:start + length])
    if len(data) != length or TAIL.unpack_from(content, start + length)[0] != masked_checksum(data):
        raise ValueError(f"damaged record at byte {at}")
    return data, start + length + TAIL.size + 1


def document_data(doc_id: int, width: int, ids: bytes) -> bytes:
    return DOCUMENT.pack(doc_id, width) + ids


def read_ids(data: bytes) -> tuple[int, np.ndarray]:
    doc_id, width = DOCUMENT.unpack_from(data)
    return doc_id, np.frombuffer(data, f"<u{width}", offset=DOCUMENT.size).astype("<u4")


def in_pieces(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about as many bytes of text each, so that long texts don't add up in memory."""
    size = np.cumsum(pc.binary_length(batch[text]).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(size, (size[start - 1] if start else 0) + BYTES_AT_ONCE, "right"))
        end = max(end, start + 1)
        yield batch.slice(start, end - start)
        start = end


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode every text, append `end_id`, and write shards and index below `folder`.

    Records lie in ascending `doc_id` order, within shards and from shard to shard.  `tokenizer` is
    the content of a tokenizer's JSON file.  A null text is empty, so its record holds only the end id;
    repeated rows have a record each; a null `doc_id` is written as the smallest long; an empty table gives no records.
    Spark's own sink writes the files, so a task that is repeated or lost leaves no partial shard.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sent = spark.sparkContext.broadcast(tokenizer)
    width = 2 if max(vocabulary_size(tokenizer) - 1, end_id) < 2**16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(sent.value, width)
        end = end_id.to_bytes(width, "little")
        for batch in batches:
            for part in in_pieces(batch, "text"):
                framed = (frame(document_data(i, width, own + end))[:-1]
                          for i, own in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())))
                yield pa.RecordBatch.from_arrays([pa.array(framed, pa.binary())], ["record"])
            del batch, part
            pa.default_memory_pool().release_unused()

    records = (docs.repartitionByRange(max(1, -(-size // shard_bytes)), "doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(encode, "record binary"))
    # The text sink writes a string's bytes as they are, and a newline after each.
    records.select(F.col("record").cast("string").alias("value")).write.text(f"{folder}/shards")
    placed = read_records(spark, folder).select("shard", "offset", "length", "doc_id", "before", F.crc32("ids").alias("ids_crc32"),
                                                (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))
    placed.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every record, read from the shards: `shard`, `offset`, `length`, `doc_id`, `before` (tokens earlier in the shard),
    `ids_crc32` (of the ids as unsigned 32-bit integers) and `n_tokens`."""
    schema = "shard string, offset long, length long, doc_id long, before long, ids_crc32 long, n_tokens long"
    return spark.read.schema(schema).parquet(f"{folder}/index")


def shard_starts(index: DataFrame) -> DataFrame:
    """Tokens in all shards before each one; shards are numbered in their names."""
    number = F.regexp_extract("shard", r"part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    return (index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
            .select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("shard_start")))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records, file by file: `shard`, `offset`, `length`, `doc_id`, `before` (tokens earlier in the shard) and `ids`.

    `ids` are the token ids as little-endian unsigned 32-bit integers.
    """
    # A session of its own, as its tasks are to take one file at a time.
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/shards")
             .select("path", "content"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder.cache_clear()  # a process that wrote records before needs the memory now
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _parsed(path.as_py(), memoryview(content.as_buffer()))
            del batch, content
            pa.default_memory_pool().release_unused()

    return files.mapInArrow(parse, "shard string, offset long, length long, doc_id long, before long, ids binary")


def _parsed(shard: str, content: memoryview) -> Iterator[pa.RecordBatch]:
    """The records of one shard, in batches of bounded size."""
    types = [pa.string(), *[pa.int64()] * 4, pa.binary()]
    names = ["shard", "offset", "length", "doc_id", "before", "ids"]
    at, before, rows, size = 0, 0, [], 0
    while at < len(content) or rows:
        if at < len(content):
            data, after = unframe(content, at)
            doc_id, ids = read_ids(data)
            rows.append((shard, at, after - at, doc_id, before, ids.tobytes()))
            at, before, size = after, before + len(ids), size + after - at
        if size >= BYTES_AT_ONCE or at >= len(content):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)
            rows, size = [], 0


@lru_cache(maxsize=8)
def _opened(path: str):
    from pyarrow import fs

    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


def read_at(places: DataFrame) -> DataFrame:
    """Only the records that rows of the index name, in the order of those rows: `doc_id` and `ids`."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_id, ids = read_ids(unframe(_opened(row["shard"]).read_at(row["length"], row["offset"]))[0])
                yield pa.RecordBatch.from_pydict({"doc_id": [doc_id], "ids": [ids.tobytes()]})

    return places.select("shard", "offset", "length").mapInArrow(fetch, "doc_id long, ids binary")
