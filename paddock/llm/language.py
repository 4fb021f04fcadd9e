"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes deep, learnt once
and then frozen. A byte costs the code length that its longest known context
gives it; where the context has not seen the byte, the escape probability is
paid and the next shorter context is asked, down to a uniform byte. The
language that codes a text in the fewest bits is its prediction. Escapes do
not exclude the bytes already ruled out by longer contexts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.batches import pieces, sums, text_of, utf8, with_columns

DEPTH = 3
_SLOTS = 22
UNKNOWN = "und"


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the lower-cased texts with the three before it, and the texts' first entries.

    Texts begin as if after line feeds.
    """
    data, bounds = utf8(pc.utf8_lower(texts))
    padded = np.full(len(data) + DEPTH * (len(bounds) - 1), 0x0A, np.uint32)
    at = np.arange(len(data)) + np.repeat(DEPTH * np.arange(1, len(bounds)), np.diff(bounds))
    padded[at] = data
    gram = padded[at]
    for back in range(1, DEPTH + 1):
        gram = gram | padded[at - back] << np.uint32(8 * back)
    return gram, bounds


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands among the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTree:
    """One language's frozen statistics: bits of each seen byte and of each escape, by depth."""

    def __init__(self, gram: np.ndarray, count: np.ndarray):
        self.levels = []
        for depth in range(DEPTH, -1, -1):
            mask = np.uint32((1 << 8 * (depth + 1)) - 1)
            seen, inverse = np.unique(gram & mask, return_inverse=True)
            times = np.bincount(inverse, count)
            context, inverse = np.unique(seen >> np.uint32(8), return_inverse=True)
            distinct = np.bincount(inverse)
            total = np.bincount(inverse, times) + distinct
            self.levels.append((mask, seen, -np.log2(times / total[inverse]),
                                context, -np.log2(distinct / total)))

    def bits(self, gram: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each gram."""
        paid, unsolved = np.zeros(len(gram)), np.ones(len(gram), bool)
        for mask, seen, cost, context, escape in self.levels:
            at, found = _find(seen, gram & mask)
            paid += np.where(unsolved & found, cost[at], 0)
            unsolved &= ~found
            at, known = _find(context, (gram & mask) >> np.uint32(8))
            paid += np.where(unsolved & known, escape[at], 0)
        return paid + 8.0 * unsolved


class LanguageModel:
    """The trees of all languages, with the costs of every gram seen in learning tabled."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.names = sorted(counts)
        self.trees = [ContextTree(*counts[name]) for name in self.names]
        self.seen = np.unique(np.concatenate([counts[n][0] for n in self.names] or [np.zeros(0, np.uint32)]))
        self.costs = self._compute(self.seen)
        self.slots = np.zeros(1 << _SLOTS, np.int32)
        self.slots[self._slot(self.seen)] = np.arange(len(self.seen))

    @staticmethod
    def _slot(gram: np.ndarray) -> np.ndarray:
        return gram * np.uint32(0x9E3779B1) >> np.uint32(32 - _SLOTS)

    def _compute(self, gram: np.ndarray) -> np.ndarray:
        return np.stack([t.bits(gram) for t in self.trees], axis=1) if self.trees else np.zeros((len(gram), 0))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Exact code length in bits of each text (row) in each language (column)."""
        gram, firsts = grams(texts)
        row = self.slots[self._slot(gram)]
        missed = np.flatnonzero(self.seen[row] != gram)
        others, back = np.unique(gram[missed], return_inverse=True)
        cost = self.costs[row]
        cost[missed] = self._compute(others)[back]
        return sums(cost, firsts)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        docs_per_language: int = 1500) -> LanguageModel:
    """Learn from about ``docs_per_language`` whole documents of each language, chosen by key hash.

    The bound fixes the size of the statistics that reach the driver. Rows
    without text, language or key teach nothing.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    rows = rows.where("_lang IS NOT NULL AND _key IS NOT NULL AND length(_text) > 0")
    shares = rows.groupBy("_lang").agg((F.lit(docs_per_language) / F.count(F.lit(1))).alias("_share"))
    sample = (rows.join(F.broadcast(shares), "_lang")  # one row for each language
              .where(F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) < F.col("_share") * (1 << 30))
              .select("_lang", "_text"))

    def count(batches):
        for batch in batches:
            for piece in pieces(batch):
                names = piece.column(0).dictionary_encode()
                gram, firsts = grams(text_of(piece, "_text"))
                which = np.repeat(names.indices.to_numpy(), np.diff(firsts))
                for i, name in enumerate(names.dictionary.to_pylist()):
                    seen, times = np.unique(gram[which == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(seen)), pa.array(seen.astype(np.int64)), pa.array(times)],
                        names=["lang", "gram", "n"])

    found = (sample.mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = found["lang"].combine_chunks().dictionary_encode()
    which = names.indices.to_numpy(zero_copy_only=False)
    gram, n = found["gram"].to_numpy().astype(np.uint32), found["n"].to_numpy()
    return LanguageModel({name: (gram[which == i], n[which == i])
                          for i, name in enumerate(names.dictionary.to_pylist())})


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the prediction among all languages' likelihoods.

    Texts that are NULL or hold no letter, and all texts if no language was
    learnt, are ``und`` with score 0. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def run(piece):
            texts = text_of(piece, text)
            written = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            if not model.names:
                return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
            bits = model.lengths(texts)
            best = bits.argmin(axis=1)
            extra = bits - bits.min(axis=1, keepdims=True)
            share = 1 / np.exp2(-np.minimum(extra, 1000)).sum(axis=1)
            names = pa.array(model.names).take(pa.array(best))
            return [pc.if_else(pa.array(written), names, UNKNOWN), pa.array(np.where(written, share, 0.0))]
        return run
    fields = T.StructType().add("lang_pred", T.StringType()).add("score", T.DoubleType())
    return with_columns(docs, fields, start)
