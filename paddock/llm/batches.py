"""Running numpy and Arrow code over a table's text, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Halve a batch until each piece is small or a single row."""
    if batch.num_rows <= 1 or batch.nbytes <= most:
        yield batch
        return
    half = batch.num_rows // 2
    yield from pieces(batch.slice(0, half), most)
    yield from pieces(batch.slice(half), most)


def with_columns(df: DataFrame, fields: T.StructType,
                 start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
                 piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Append columns that Python computes from each piece of rows.

    ``start`` runs once in each task and returns the function that maps a
    piece to one array per field; if that has a ``release``, it is called at
    the task's end. Columns of ``df`` with the same names are
    replaced, as ``withColumn`` does.
    """
    names = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if f.name.lower() not in names]
    schema = T.StructType(kept + list(fields))
    kept_at = [i for i, f in enumerate(df.schema) if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for piece in pieces(batch, piece_bytes):
                arrays = [piece.column(i) for i in kept_at] + list(compute(piece))
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)
        # Workers stay for later tasks; what they no longer need goes back to the executor.
        getattr(compute, "release", lambda: None)()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def text_of(piece: pa.RecordBatch, column: str) -> pa.Array:
    """The text column with NULL read as empty text."""
    return piece.column(piece.schema.get_field_index(column)).fill_null("")


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text begins (one more entry: the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    buffers = texts.buffers()
    bounds = np.frombuffer(buffers[1], np.int64 if wide else np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or buffers[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(buffers[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of each text's first word.

    Words are runs of bytes other than space and the controls 0x09 to 0x0D;
    the last array has one more entry, the number of all words.
    """
    inside = np.empty(len(data) + 1, bool)
    inside[:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    inside[-1] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(starts, bounds)


def sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of each consecutive group; ``firsts`` as ``words`` returns it. Empty groups give 0."""
    total = np.zeros((len(firsts) - 1, *values.shape[1:]), values.dtype)
    full = firsts[:-1] < firsts[1:]
    if full.any():
        total[full] = np.add.reduceat(values, firsts[:-1][full], axis=0)
    return total


def held_out(doc_id: str):
    """True for the fifth of rows that no model may learn from."""
    from pyspark.sql import functions as F
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0
