"""Token ids stored as compressed planes.

The id stream of a corpus is cut into blocks of a fixed number of ids. A block is transposed
into planes (the first bytes of all ids, then the second bytes, and so on; or single bits),
since bytes of one rank resemble each other and compress well. Each plane is compressed by
itself. A block is one row of a Parquet table, whose plain columns tell which documents lie in
it; a small index table gives each block's place in the whole stream.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from urbanpulse.llm.encoding import piece_encoder
from urbanpulse.llm.words import text_slices

BLOCK_IDS = 1 << 16
#: A block: its file and number in it, the ids before it in the file, its planes and their sizes,
#: and the documents in it with their number in the file and their ids in this block.
_BLOCKS = pa.schema({
    "file": pa.int32(), "block": pa.int32(), "first": pa.int64(), "n_ids": pa.int32(),
    "bits": pa.bool_(), "plane_bytes": pa.list_(pa.int32()), "planes": pa.binary(),
    "first_doc": pa.int64(), "doc_ids": pa.list_(pa.int64()), "doc_lengths": pa.list_(pa.int32())})
_PIECES = "file int, doc long, doc_id long, first long, n_ids long, crc32 long"


def to_planes(ids: np.ndarray, bits: bool = False, level: int = 3) -> list[bytes]:
    """Compressed planes of unsigned 32-bit ids: 4 byte planes or 32 bit planes, lowest first."""
    import zstandard

    rows = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4).T
    if bits:
        rows = np.concatenate([[row >> bit & 1 for bit in range(8)] for row in rows])
        rows = np.packbits(rows, axis=1)
    packer = zstandard.ZstdCompressor(level=level)
    return [packer.compress(np.ascontiguousarray(row).tobytes()) for row in rows]


def from_planes(planes: list[bytes], count: int, bits: bool = False) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    import zstandard

    reader = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(reader.decompress(plane), np.uint8) for plane in planes])
    if bits:
        rows = np.unpackbits(rows, axis=1, count=count).reshape(4, 8, count)
        rows = np.bitwise_or.reduce(rows << np.arange(8, dtype=np.uint8)[:, None], axis=1)
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, size: int,
          bits: bool) -> Iterator[pa.RecordBatch]:
    encoder, file = piece_encoder(tokenizer), TaskContext.get().partitionId()
    ids, ends, docs = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, object)
    block = first = first_doc = 0

    def cut(upto: int) -> Iterator[pa.RecordBatch]:
        nonlocal ids, ends, docs, block, first, first_doc
        for start in range(0, upto, size):
            stop = min(start + size, upto)
            a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop)
            planes = to_planes(ids[start:stop], bits)
            lengths = np.diff(np.minimum(ends[a:b + 1], stop), prepend=start)
            yield pa.RecordBatch.from_pylist([{
                "file": file, "block": block, "first": first + start, "n_ids": stop - start,
                "bits": bits, "plane_bytes": [len(x) for x in planes], "planes": b"".join(planes),
                "first_doc": first_doc + int(a), "doc_ids": docs[a:b + 1].tolist(),
                "doc_lengths": lengths.tolist()}], schema=_BLOCKS)
            block += 1
        done = np.searchsorted(ends, upto, "right")
        ids, ends, docs = ids[upto:], ends[done:] - upto, docs[done:]
        first, first_doc = first + upto, first_doc + int(done)

    for batch in batches:
        names = np.array(batch.column(0).to_pylist(), object)
        for row, data, bounds in text_slices(batch.column(1)):
            found, at = encoder.encode(data, bounds)
            found = np.insert(found, at[1:], end_id)
            ends = np.concatenate([ends, len(ids) + at[1:] + np.arange(1, len(at))])
            docs = np.concatenate([docs, names[row:row + len(at) - 1]])
            ids = np.concatenate([ids, found])
            yield from cut(len(ids) // size * size)
    if len(ids):
        yield from cut(len(ids))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            cuts = np.cumsum([0, *block["plane_bytes"]])
            planes = [block["planes"][a:b] for a, b in zip(cuts, cuts[1:])]
            raw = from_planes(planes, block["n_ids"], block["bits"]).tobytes()
            ends = np.cumsum([0, *block["doc_lengths"]])
            count = len(ends) - 1
            yield pa.RecordBatch.from_arrays([
                pa.array([block["file"]] * count, pa.int32()),
                pa.array(block["first_doc"] + np.arange(count)),
                pa.array(block["doc_ids"], pa.int64()),
                pa.array(block["first"] + ends[:-1]), pa.array(np.diff(ends)),
                pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends, ends[1:])],
                         pa.int64())], names=[x.split()[0] for x in _PIECES.split(", ")])


def joined_crc32(crcs: list[int], lengths: list[int]) -> int:
    """The crc32 of concatenated byte strings from their own checksums and lengths."""
    total = crcs[0]
    for crc, length in zip(crcs[1:], lengths[1:]):
        zeros = bytes(length)  # a checksum is linear: run the first one over zeros, then add
        total = zlib.crc32(zeros, total) ^ zlib.crc32(zeros) ^ crc
    return total


def write_token_planes(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                       id_column: str = "doc_id", text_column: str = "text",
                       block_ids: int = BLOCK_IDS, bits: bool = False) -> None:
    """Encodes every text and stores the ids, with ``end_id`` after each document, in ascending
    order of the document id: blocks under ``folder/blocks``, their index under ``folder/index``.

    A null text counts as empty, so each row leaves at least its end id. Rows with a null id come
    first; rows with one id stand side by side, each on its own. An empty table leaves no blocks.
    Other columns are ignored.
    """
    spark, schema = docs.sparkSession, from_arrow_schema(_BLOCKS)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    (rows.repartitionByRange("doc_id", F.xxhash64("text"))
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(functools.partial(_pack, tokenizer=tokenizer, end_id=end_id, size=block_ids,
                                   bits=bits), schema)
     .write.option("compression", "none").parquet(f"{folder}/blocks"))
    blocks = spark.read.schema(schema).parquet(f"{folder}/blocks")
    (blocks.join(_file_starts(blocks), "file")
     .select("file", "block", (F.col("file_start") + F.col("first")).alias("start"), "n_ids",
             "plane_bytes", F.element_at("doc_ids", 1).alias("first_doc_id"))
     .write.parquet(f"{folder}/index"))


def _file_starts(blocks: DataFrame) -> DataFrame:
    """Ids before each file; one row per file, so a single task can add them up."""
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0))
                        .alias("file_start"))


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes all blocks and returns, per document: doc_id, start (ids before it), n_tokens,
    and the crc32 of its ids as little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(from_arrow_schema(_BLOCKS)).parquet(f"{folder}/blocks")
    starts = (spark.read.parquet(f"{folder}/index").groupBy("file")
              .agg(F.min("start").alias("file_start")))
    pieces = F.sort_array(F.collect_list(F.struct("first", "n_ids", "crc32")))

    @F.pandas_udf("long")
    def whole(crcs, lengths):
        return crcs.combine(lengths, lambda a, b: joined_crc32(a.tolist(), (4 * b).tolist()))

    documents = (blocks.mapInArrow(_unpack, _PIECES).groupBy("file", "doc")
                 .agg(F.first("doc_id").alias("doc_id"), F.min("first").alias("first"),
                      F.sum("n_ids").alias("n_tokens"), pieces.alias("pieces")))
    return documents.join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.col("first")).alias("start"), "n_tokens",
        whole("pieces.crc32", "pieces.n_ids").alias("ids_crc32"))
