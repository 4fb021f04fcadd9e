"""Fill-in-the-middle text: a document is cut in three and its middle moved last.

A model trained on such text learns to write what stands between a beginning
and an end. Texts are split into units (a run of ASCII letters, or any other
single character), so no cut falls inside a word. Each batch goes through one
chain of Arrow kernels: units become list arrays, these are flattened with the
number of their text, filtered by the part they belong to, and joined again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.batches import text_of, with_columns

# A unit in UTF-8 bytes, and a byte that no UTF-8 text holds to mark where it ends.
UNIT = rb"([A-Za-z]+|[^A-Za-z\x80-\xFF]|[\xC0-\xFF][\x80-\xBF]*)"
EDGE = b"\xff"
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
DRAWS = "_fim_draws"

FIELDS = T.StructType([T.StructField("units", T.LongType()), T.StructField("form", T.StringType()),
                       T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                       T.StructField("output", T.StringType())])


def _draws(key: str, seed: str) -> Column:
    """Four numbers below 2^32, fixed by the seed and the document's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All units in a row, each with its text's number and its place there, and each text's number of units."""
    marked = pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\1" + EDGE)
    lists = pc.split_pattern(marked, EDGE)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    parents = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    ordinals = np.arange(len(parents)) - (np.cumsum(lengths) - lengths)[parents]
    return pc.list_flatten(lists), parents, ordinals, lengths - 1  # an empty unit follows the last edge


def _between(units: pa.Array, parents: np.ndarray, ordinals: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """Each text's units from ``begin`` up to ``end``, joined."""
    inside = (ordinals >= begin[parents]) & (ordinals < end[parents])
    bounds = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), units.filter(pa.array(inside))), b"")


def _rearrange(piece: pa.RecordBatch, text: str, plain: int, suffix_first: int) -> list[pa.Array]:
    texts = text_of(piece, text).cast(pa.binary())
    draws = piece.column(piece.schema.get_field_index(DRAWS)).flatten().to_numpy().reshape(-1, 4)
    units, parents, ordinals, n = _split(texts)
    cuts = draws[:, :2] % (n + 1)[:, None]
    low, high = cuts.min(axis=1), cuts.max(axis=1)
    prefix, middle, suffix = (_between(units, parents, ordinals, begin, end)
                              for begin, end in ((np.zeros_like(n), low), (low, high), (high, n)))
    marked = [pc.match_substring(texts, mark).to_numpy(zero_copy_only=False) for mark in (PREFIX, SUFFIX, MIDDLE)]
    is_plain = (n == 0) | np.logical_or.reduce(marked) | (draws[:, 2] % 100 >= 100 - plain)
    is_spm = draws[:, 3] % 100 < suffix_first
    output = pc.if_else(is_spm, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, b""),
                        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, b""))
    chars = [pc.if_else(is_plain, None, pc.utf8_length(part.cast(pa.string())).cast(pa.int64()))
             for part in (prefix, middle)]
    form = np.where(is_plain, "plain", np.where(is_spm, "spm", "psm"))
    return [pa.array(n), pa.array(form, pa.string()), *chars, pc.if_else(is_plain, texts, output).cast(pa.string())]


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text", plain: int = 10, suffix_first: int = 20,
              seed: str = "1") -> DataFrame:
    """Add units, form, prefix_chars, middle_chars and output to the documents.

    The form is ``psm`` (beginning, end, middle), ``spm`` (end first) for
    ``suffix_first`` percent of the texts, or ``plain``, the text as it is, for
    ``plain`` percent and for texts that are empty or hold a part's mark; a
    plain text has NULL for its parts' lengths. NULL texts are empty, a NULL
    key counts as empty text in the draw. Rows of one key are cut at the same
    draws, so repeated rows give equal output, whatever the batch. Result
    columns replace those of the same names.
    """
    drawn = docs.withColumn(DRAWS, _draws(key, seed))
    return with_columns(drawn, FIELDS, lambda: lambda piece: _rearrange(piece, text, plain, suffix_first)).drop(DRAWS)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that a rearranged one was made from."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))
