"""Credentials in text, with weak candidates confirmed by the parts that belong to them.

Some strings give themselves away: an assigned password or token, an access
identifier with a known beginning, a long hexadecimal key. Others only mean
something together: an account name, an opaque string and a service address are
each harmless, but side by side they open a door. Weak candidates are therefore
joined by interval with the other parts around them, and reported only where
the parts complement each other.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.batches import text_of, with_columns

ASSIGN, ACCESS, HEX, ACCOUNT, OPAQUE, ENDPOINT = range(6)
KINDS = ["assign", "access", "hex", "account", "opaque", "endpoint"]
STRONG = KINDS[:3]
# What each kind looks like, and the fewest characters of its last group (or of all) that count.
_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
PATTERNS = [
    (rf"(?i)(?:password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)", 8),
    (r"(AKIA[A-Z0-9]+)", 16),
    (r"([0-9a-f]+)", 32),
    (rf"(?i)(?:user(?:name)?|login|account|client_?id){_VALUE}([A-Za-z0-9+/_.@-]+)", 3),
    (r"([A-Za-z0-9+/_-]+)", 20),
    (r"([a-z][a-z0-9+.-]*://[^\s\"'<>]+)", 8),
]
# A quick test that every text with such a part passes.
HINTS = [r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]", "AKIA", "[0-9a-f]{32}",
         r"(?i)(user(name)?|login|account|client_?id)[\"']? *[:=]", "[A-Za-z0-9+/_-]{20}", "[a-z]://"]
FINDERS = [(re.compile(pattern, re.ASCII), fewest) for pattern, fewest in PATTERNS]
IDENTIFIERS, SECRETS = (ACCESS, ACCOUNT), (ASSIGN, HEX, OPAQUE)

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def _looks_random(value: str) -> bool:
    """Opaque strings mix digits with letters of both cases, as words and numbers do not."""
    return (any(c.isdigit() for c in value) and any(c.islower() for c in value) and any(c.isupper() for c in value))


def _parts(texts: pa.Array, kind: int) -> list[tuple[int, int, int, int]]:
    """(text, kind, start, end) of each candidate of one kind."""
    finder, fewest = FINDERS[kind]
    hits = np.flatnonzero(pc.match_substring_regex(texts, HINTS[kind]).to_numpy(zero_copy_only=False))
    return [(i, kind, m.start(), m.end()) for i in hits.tolist() for m in finder.finditer(texts[i].as_py())
            if m.end(1) - m.start(1) >= fewest and (kind != OPAQUE or _looks_random(m[1]))]


def _meets(spans: np.ndarray, others: np.ndarray, reach: int) -> np.ndarray:
    """Whether one of ``others`` lies at most ``reach`` characters from each span; -1 asks for an overlap.

    Both hold (start, end) rows on one axis. With the others sorted by start,
    those that begin before a scope ends come first, and one of them reaches
    into the scope if their furthest end does.
    """
    if not len(others):
        return np.zeros(len(spans), bool)
    others = others[np.argsort(others[:, 0], kind="stable")]
    furthest = np.maximum.accumulate(others[:, 1])
    before = np.searchsorted(others[:, 0], spans[:, 1] + reach, side="right")
    return (before > 0) & (furthest[before - 1] >= spans[:, 0] - reach)


def linked(parts: np.ndarray, reach: int) -> np.ndarray:
    """The strong parts, and the weak ones whose complements stand within ``reach``.

    An account needs a secret, an opaque string an identifier, an endpoint
    both. A weak candidate that overlaps a strong part is that part again, and
    an opaque string inside an account or an endpoint belongs to it.
    """
    kinds = parts[:, 1]
    # One axis for all texts, with gaps that no scope bridges.
    axis = parts[:, 2:] + (parts[:, :1] * (parts[:, 3].max(initial=0) + 2 * reach + 2))
    strong = kinds <= HEX
    sound = strong | ~_meets(axis, axis[strong], -1)
    sound &= (kinds != OPAQUE) | ~_meets(axis, axis[np.isin(kinds, (ACCOUNT, ENDPOINT))], -1)
    near_secret = _meets(axis, axis[sound & np.isin(kinds, SECRETS)], reach)
    near_identifier = _meets(axis, axis[sound & np.isin(kinds, IDENTIFIERS)], reach)
    needs = np.select([kinds == ACCOUNT, kinds == OPAQUE], [near_secret, near_identifier], near_secret & near_identifier)
    return parts[strong | (sound & needs)]


def _spans(piece: pa.RecordBatch, text: str, reach: int) -> list[pa.Array]:
    texts = text_of(piece, text)
    found = [part for kind in range(len(KINDS)) for part in _parts(texts, kind)]
    parts = linked(np.array(found, np.int64).reshape(-1, 4), reach)
    parts = parts[np.lexsort((parts[:, 1], parts[:, 2], parts[:, 0]))]
    bounds = np.searchsorted(parts[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [pa.array(KINDS).take(pa.array(parts[:, 1])), pa.array(parts[:, 2], pa.int32()), pa.array(parts[:, 3], pa.int32())],
        names=["kind", "start", "end"])
    return [pa.ListArray.from_arrays(pa.array(bounds), spans)]


def find(docs: DataFrame, text: str = "text", reach: int = 200, column: str = "credentials") -> DataFrame:
    """Add the credentials of each text: an array of (kind, start, end), by start, then kind as listed.

    Positions count characters, the end is exclusive. ``reach`` is how far
    apart, in characters, parts may stand that belong together. Matches of one
    kind never overlap; those of different strong kinds may. NULL and empty
    texts have none. A column of the result's name is replaced.
    """
    return with_columns(docs, T.StructType([T.StructField(column, SPANS)]), lambda: lambda piece: _spans(piece, text, reach))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                     s["end"].cast("string"))))
