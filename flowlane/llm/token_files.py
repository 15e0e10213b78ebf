"""Write token ids of documents to compact binary files, in document order, and read them back.

A file set is a Parquet folder with one row per block of consecutive documents:

* ``docs`` and ``lengths``: document ids and their numbers of token ids;
* ``ranked``: the block's distinct ids, most frequent first (uint32, little-endian);
* ``control``: two bits per id, four ids a byte: bytes of its rank, less one;
* ``data``: the ranks, one to four bytes each;
* ``shard``, ``first_token``, ``n_tokens``: the block's place in the file set.

Frequent ids take one byte.  Control bytes index a table of lengths, so a
block is decoded with a few array operations.  Parquet carries the blocks
because Spark commits its files atomically on any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flowlane.llm.arrow import map_batches
from flowlane.llm.tokens import default_tokenizer, encoder
from flowlane.session import scratch_path
from flowlane.sources.tables import read_table

BLOCK_TOKENS = 4 << 20
END_ID = 1

#: Lengths of the four values that each control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    extra = (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = extra
    return (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1).astype(np.uint8).tobytes(), data.tobytes()


def decode_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values behind control and data bytes."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def _block(docs: list, ids: list[np.ndarray], shard: int, first: int) -> dict:
    tokens = np.concatenate(ids)
    distinct, which, n = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    control, data = encode_values(rank[which])
    return {
        "shard": shard, "first_token": first, "n_tokens": len(tokens), "docs": docs, "lengths": [len(x) for x in ids],
        "ranked": distinct[order].astype("<u4").tobytes(), "control": control, "data": data,
    }


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of ``doc_id``.

    Null and empty texts hold the end id only.  Null document ids come first;
    rows with equal ids are ordered by their text's hash and all kept.
    """
    kind = docs.schema[doc_id]
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).repartitionByRange("doc", F.xxhash64("text"))
    schema = StructType.fromDDL(
        "shard int, first_token bigint, n_tokens bigint, lengths array<bigint>, ranked binary, control binary, data binary")
    schema = StructType([*schema.fields, StructField("docs", StructType.fromDDL("d array<int>")["d"].dataType)])
    schema["docs"].dataType.elementType = kind.dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer).encode, TaskContext.get().partitionId()
        held, ids, size, first, out = [], [], 0, 0, None
        for batch in batches:
            out = pa.schema([
                ("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("lengths", pa.list_(pa.int64())),
                ("ranked", pa.binary()), ("control", pa.binary()), ("data", pa.binary()), ("docs", pa.list_(batch["doc"].type)),
            ])
            for doc, value in zip(batch["doc"].to_pylist(), batch["text"]):
                tokens = encode(value.as_py())
                held.append(doc)
                ids.append(np.append(tokens, tokens.dtype.type(end_id)))
                size += len(ids[-1])
                if size >= block_tokens:
                    yield pa.RecordBatch.from_pylist([_block(held, ids, shard, first)], out)
                    held, ids, size, first = [], [], 0, first + size
        if held:
            yield pa.RecordBatch.from_pylist([_block(held, ids, shard, first)], out)

    map_batches(rows.sortWithinPartitions("doc", F.xxhash64("text"), "text"), run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: doc_id, start (ids before it), n_tokens and token_ids (little-endian uint32)."""
    blocks = spark.read.parquet(path)
    totals = dict(blocks.groupBy("shard").agg(F.sum("n_tokens")).collect())  # one entry per file
    starts, before = {}, 0
    for shard in sorted(totals):
        starts[shard], before = before, before + totals[shard]
    starts = spark.sparkContext.broadcast(starts)
    schema = StructType.fromDDL("doc_id int, start bigint, n_tokens bigint, token_ids binary")
    schema["doc_id"].dataType = blocks.schema["docs"].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.select(["shard", "first_token", "n_tokens", "lengths", "ranked", "control", "data"]).to_pylist()):
                ranks = decode_values(block["control"], block["data"], block["n_tokens"])
                ids = np.frombuffer(block["ranked"], "<u4")[ranks]
                lengths = np.array(block["lengths"], np.int64)
                ends = np.cumsum(lengths)
                bounds = np.concatenate([[0], ends * 4]).astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                start = ends - lengths + block["first_token"] + starts.value[block["shard"]]
                yield pa.RecordBatch.from_arrays(
                    [batch["docs"][i].values, pa.array(start), pa.array(lengths), tokens], schema.names)

    columns = ["shard", "first_token", "n_tokens", "lengths", "ranked", "control", "data", "docs"]
    return map_batches(blocks.select(*columns), run, schema)


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, default_tokenizer("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
