"""Run NumPy code over Arrow batches of a DataFrame, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

from flowlane.session import ship_package

#: Text bytes handled at once in a task, so that temporary arrays stay small.
PIECE_BYTES = 2 << 20


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` with this package available on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def with_columns(df: DataFrame, columns: str, fn: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Append ``columns`` (a DDL list) computed by ``fn`` from each batch.

    Columns of ``df`` with one of those names are replaced.
    """
    added = _parse_datatype_string(columns)
    df = df.drop(*added.names)
    schema = StructType([*df.schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *fn(batch)], [*batch.schema.names, *added.names])

    return map_batches(df, run, schema)


def text_pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Split a column of texts into runs of whole texts of about ``size`` bytes; yields (first row, texts).

    Nulls become empty texts.
    """
    import pyarrow.compute as pc

    texts = pc.fill_null(texts, "")
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(texts), pa.int64())).to_numpy()
    first = done = 0
    for row in range(len(texts)):
        if ends[row] - done >= size or row == len(texts) - 1:
            yield first, texts.slice(first, row + 1 - first)
            first, done = row + 1, ends[row]
