"""Reading whole texts in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text that a task turns into Python strings at once.  One text longer than this is a slice of its own.
SLICE_BYTES = 4_000_000


def slices(batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``slice_bytes`` in each; no row is left out."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > slice_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def _array(values, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, kind)


def _apply(batches, function, column, schema):
    for part in slices(batches, column):
        texts = [text or "" for text in part.column(column).to_pylist()]
        out = function(part, texts)
        yield pa.RecordBatch.from_arrays([_array(out[f.name], f.type) for f in schema], schema=schema)


def map_texts(df: DataFrame, column: str, function: Callable, schema: pa.Schema, ddl: str) -> DataFrame:
    """Run ``function(batch, texts)`` over bounded slices of ``df``.

    ``texts`` are the values of ``column``, with NULL as the empty text; the
    function returns a dict with one list or array per field of ``schema``,
    which ``ddl`` states once more for Spark.
    """
    return df.mapInArrow(partial(_apply, function=function, column=column, schema=schema), ddl)
