"""Text quality as a logistic regression on hashed word n-grams.

Weights come from follow-the-regularised-leader updates, one document at a
time, over a bounded sample of labelled documents; every document is then
scored as a sparse dot product. A word that repeats the one before it counts
as a repeat mark, so looping text looks alike whatever word it loops on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.batches import pieces, sums, text_of, utf8, with_columns, words

BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(0x100000001B3)
_REPEAT = np.uint64(0x5BD1E995)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed slots of all words and word pairs, each with the texts' first entries."""
    data, bounds = utf8(texts)
    starts, ends, firsts = words(data, bounds)
    lengths = ends - starts
    places = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, _PLACE))
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = data[within + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    word = sums(letters * places[within], np.concatenate([[0], np.cumsum(lengths)]))
    again = np.zeros(len(word), bool)
    again[1:] = word[1:] == word[:-1]
    opening = np.zeros(len(word) + 1, bool)
    opening[firsts] = True
    again &= ~opening[:-1]
    word = np.where(again, _REPEAT, word)
    follows = np.flatnonzero(~opening[1:-1]) + 1 if len(word) > 1 else np.zeros(0, np.int64)
    pair = (word[follows - 1] * _SPREAD) ^ word[follows]
    slot = lambda h: ((h ^ (h >> np.uint64(29))) * _SPREAD >> np.uint64(64 - BITS)).astype(np.int64)
    return slot(word), firsts, slot(pair * _PLACE), np.searchsorted(follows, firsts)


def ftrl(examples: list[tuple[np.ndarray, int]], passes: int, alpha: float = 1.0, beta: float = 1.0,
         l1: float = 0.01, l2: float = 0.05) -> np.ndarray:
    """Weights after follow-the-regularised-leader passes; the last weight is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for _ in range(passes):
        for slots, label in examples:
            at, count = np.unique(slots, return_counts=True)
            at = np.append(at, 1 << BITS)
            x = np.append(count / np.sqrt(max(1, len(slots))), 1.0)
            w = _weights(z[at], n[at], alpha, beta, l1, l2)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return _weights(z, n, alpha, beta, l1, l2).astype(np.float32)


def _weights(z, n, alpha, beta, l1, l2):
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality", sample: int = 8000, updates: int = 32_000) -> np.ndarray:
    """Learn weights from about ``sample`` labelled documents, chosen by a hash of their key.

    The sample bounds what one task holds; smaller ones are passed over more
    often, for about ``updates`` updates in all. Rows without a key, or with a label
    other than 0 and 1, teach nothing. Without any labelled row all weights
    are 0 and every text scores 0.5.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
             .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")))
    share = min(1.0, sample / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # About ``sample`` small rows whatever the size of the labels: safe to broadcast.
    chosen = (docs.join(F.broadcast(known), docs[key] == F.col("_key"))
              .select("_key", F.col(text).alias("_text"), "_label")
              .repartition(1).sortWithinPartitions(F.xxhash64("_key"), "_key", "_label"))

    def learn(batches):
        examples = []
        for batch in batches:
            for piece in pieces(batch):
                one, at_one, two, at_two = ngrams(text_of(piece, "_text"))
                for i, y in enumerate(piece.column(2).to_pylist()):
                    examples.append((np.concatenate([one[at_one[i]:at_one[i + 1]],
                                                     two[at_two[i]:at_two[i + 1]]]).astype(np.int32), y))
        if examples:
            yield pa.RecordBatch.from_pydict({"weights": [ftrl(examples, -(-updates // len(examples))).tobytes()]})

    rows = chosen.mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(rows[0].weights, np.float32) if rows else np.zeros((1 << BITS) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", column: str = "score") -> DataFrame:
    """Add each whole text's probability of label 1.

    NULL and empty texts get the probability that the bias alone gives.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def start():
        w = shared.value

        def run(piece):
            one, at_one, two, at_two = ngrams(text_of(piece, text))
            total = sums(w[one].astype(float), at_one) + sums(w[two].astype(float), at_two)
            size = np.maximum(1, np.diff(at_one) + np.diff(at_two))
            return [pa.array(1 / (1 + np.exp(-np.clip(total / np.sqrt(size) + w[-1], -35, 35))))]
        return run
    return with_columns(docs, T.StructType().add(column, T.DoubleType()), start)
