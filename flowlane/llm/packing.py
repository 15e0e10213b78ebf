"""Pack tokenized documents into training sequences with little padding.

Documents longer than a window are cut into full windows first.  What remains
is placed by best-fit decreasing: largest piece first, each into the open
window that it fills most tightly, which a segment tree over the remaining
capacities finds in a few steps.  Pieces are dealt by hash into groups of
some million ids that are packed independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flowlane.llm.arrow import map_batches
from flowlane.llm.tokens import default_tokenizer, encoder
from flowlane.sources.tables import read_table

WINDOW = 4096
END_ID = 2
#: Text packed in one group; its last, partly filled windows are the only padding of note.
GROUP_TEXT_BYTES = 8 << 20


class OpenWindows:
    """Open windows by remaining capacity; a segment tree over capacities finds the tightest fit."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of the tightest window with room for ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.filled[node]
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Window and offset of each piece, by best-fit decreasing."""
    windows, offsets = [0] * len(lengths), [0] * len(lengths)
    open_windows, used = OpenWindows(size), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        capacity, window = open_windows.take(lengths[i]) or (size, used)
        used = max(used, window + 1)
        windows[i], offsets[i] = window, size - capacity
        if capacity > lengths[i]:
            open_windows.add(capacity - lengths[i], window)
    return windows, offsets


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, doc_id: str = "doc_id",
    text: str = "text", group_bytes: int = GROUP_TEXT_BYTES,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``window`` ids.

    Columns: doc_id, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset and token_ids (little-endian uint32).
    Null and empty texts hold the end id only; rows with equal or null
    document ids are packed like any other.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    groups = max(1, round(size / group_bytes))
    key = StructField("doc_id", docs.schema[doc_id].dataType)
    cut = StructType([key, *StructType.fromDDL("start bigint, doc_tokens bigint, ids binary").fields])
    placed = StructType([
        key, *StructType.fromDDL("start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary").fields])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                rows, starts, totals, ids = [], [], [], []
                for row, value in enumerate(part["text"]):
                    tokens = encode(value.as_py())
                    tokens = np.append(tokens, tokens.dtype.type(end_id))
                    for start in range(0, len(tokens), window):
                        rows.append(row)
                        starts.append(start)
                        totals.append(len(tokens))
                        ids.append(tokens[start: start + window].tobytes())
                columns = [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(starts), pa.array(totals), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, cut.names)

    def place(key: tuple, table: pa.Table) -> pa.Table:
        kind = encoder(tokenizer).dtype
        ids = [np.frombuffer(x, kind) for x in table["ids"].to_pylist()]
        lengths = [len(x) for x in ids]
        windows, offsets = best_fit(lengths, window)
        sequence = np.array(windows, np.int64) + (key[0].as_py() << 32)
        return pa.table([
            table["doc_id"], table["start"], pa.array(lengths, pa.int64()), table["doc_tokens"], pa.array(sequence),
            pa.array(offsets, pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
        ], placed.names)

    found = map_batches(rows, pieces, cut)
    group = F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups))
    return found.withColumn("group", group).groupBy("group").applyInArrow(place, placed)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and give each piece's place and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, default_tokenizer("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
