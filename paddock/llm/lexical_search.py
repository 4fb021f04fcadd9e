"""Ranked lexical search for a set of items over all documents, scoring equal bags of words once.

Only an item's own terms can score. Each document is therefore reduced to how
often it holds the terms of any item, and to a number for its length. Documents
equal in both score alike, whatever else they say: they form a class, which is
scored once and then replaced by its members.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.batches import pieces, text_of, with_columns
from paddock.scratch import ScratchTables

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
STRETCH = 1 << 20
BLOCK_CHARS = 4_000_000
CLASSES_AT_ONCE = 512
LAST = (1 << 63) - 1  # stands for a missing key, which sorts last

BAG = T.StructType([T.StructField("n", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
                    T.StructField("counts", T.ArrayType(T.IntegerType()))])
SCORED = T.StructType([T.StructField("item", T.IntegerType()), T.StructField("score", T.LongType()),
                       T.StructField("bag", T.LongType()), T.StructField("first", T.LongType())])


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, stretch by stretch, so that a very long one needs little memory."""
    folded, begin = text.encode().translate(FOLD), 0
    while begin < len(folded):
        end = folded.find(b" ", begin + STRETCH)
        end = len(folded) if end < 0 else end
        yield folded[begin:end].split()
        begin = end


def _bags(piece: pa.RecordBatch, text: str, vocabulary: dict[bytes, int]) -> list[pa.Array]:
    """Length of each text, and the items' terms that it holds, by number, with their counts."""
    lengths, held = [], []
    for value in text_of(piece, text):
        counts = Counter()
        for stretch in terms_of(value.as_py()):
            counts.update(stretch)
        lengths.append(counts.total())
        held.append(sorted((vocabulary[t], counts[t]) for t in counts.keys() & vocabulary.keys()))
    return [pa.array(lengths, pa.int64())] + [
        pa.array([[pair[side] for pair in bag] for bag in held], pa.list_(pa.int32())) for side in (0, 1)]


class _Leaders:
    """The best classes of each item that one task has seen: highest score, then smallest first document."""

    def __init__(self, items: int, most: int):
        self.items, self.most = items, most
        self.rows = np.empty((0, 4), np.int64)  # item, score, bag, first
        self.bar = np.ones(items, np.int64)     # the least score that may still lead

    def add(self, scores: np.ndarray, bags: np.ndarray, firsts: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.bar[:, None])
        rows = np.concatenate([self.rows, np.stack([item, scores[item, at], bags[at], firsts[at]], axis=1)])
        rows = rows[np.lexsort((rows[:, 3], -rows[:, 1], rows[:, 0]))]
        begins = np.searchsorted(rows[:, 0], np.arange(self.items))
        place = np.arange(len(rows)) - begins[rows[:, 0]]
        last = rows[place == self.most - 1]
        self.bar[last[:, 0]] = last[:, 1]
        self.rows = rows[place < self.most]


def _score(batches: Iterator[pa.RecordBatch], items: list[list[int]], weights: np.ndarray,
           most: int) -> Iterator[pa.RecordBatch]:
    """Score each class for every item and give the leaders of this task."""
    leaders = _Leaders(len(items), most)
    for batch in batches:
        for piece in pieces(batch):
            for begin in range(0, piece.num_rows, CLASSES_AT_ONCE):
                classes = piece.slice(begin, CLASSES_AT_ONCE)
                bags, lengths, terms, counts, firsts = (classes.column(name) for name in ("bag", "m", "terms", "counts", "first"))
                owner = pc.list_parent_indices(terms).to_numpy()
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                gain = np.zeros((len(weights), classes.num_rows), np.int64)
                gain[term, owner] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * lengths.to_numpy()[owner]))
                scores = np.stack([gain[terms_held].sum(axis=0) for terms_held in items])
                leaders.add(scores, bags.to_numpy(), firsts.to_numpy())
    yield pa.RecordBatch.from_arrays([pa.array(leaders.rows[:, 0], pa.int32())]
                                     + [pa.array(leaders.rows[:, i]) for i in (1, 2, 3)], names=SCORED.names)


def _search_block(scratch: ScratchTables, docs: DataFrame, items: list, most: int) -> DataFrame:
    """The best documents for one block of items: item (its number), rank, key and score."""
    held = [[t for stretch in terms_of(i.text or "") for t in stretch] for i in items]
    vocabulary = {t: number for number, t in enumerate(sorted({t for terms in held for t in terms}))}
    numbers = [[vocabulary[t] for t in terms] for terms in held]
    read = with_columns(docs, BAG, lambda: lambda piece: _bags(piece, "text", vocabulary))
    bags = scratch.replace(read.drop("text").where("n > 0"), "bags")
    n_docs, n_terms = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    for term, holders in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    same = ["bag", "m", "terms", "counts"]
    m = F.expr(f"75 + (25 * n * {n_docs}L) DIV {max(n_terms, 1)}L")
    known = bags.where(F.size("terms") > 0).withColumn("m", m).withColumn("bag", F.xxhash64("m", "terms", "counts"))
    classes = known.groupBy(*same).agg(F.coalesce(F.min("key"), F.lit(LAST)).alias("first"))
    found = classes.mapInArrow(lambda batches: _score(batches, numbers, weights, most), SCORED)
    ahead = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "first"))
    top = scratch.replace(found.withColumn("_ahead", ahead).where(F.col("_ahead") <= most).drop("_ahead"), "top")
    # What is sent around below has at most `most` classes for each item of the block.
    members = known.join(F.broadcast(top.select("bag").distinct()), "bag")
    within = Window.partitionBy(*same).orderBy(F.asc_nulls_last("key"))
    members = (members.withColumn("_nth", F.row_number().over(within)).where(F.col("_nth") <= most)
               .withColumn("first", F.coalesce(F.first("key").over(within), F.lit(LAST))))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key")))
    return (members.join(F.broadcast(top), ["bag", "first"]).withColumn("rank", rank).where(F.col("rank") <= most)
            .select("item", "rank", "key", "score"))


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
           item_text: str = "text", most: int = 20) -> DataFrame:
    """The ``most`` best documents for each item: item, rank from 1, key and score.

    A term weighs more the fewer documents hold it; its count in a document
    adds less and less, and less in a long document. Only scores above 0 count.
    Equal scores rank by key, a whole number, NULL last. NULL texts have no
    terms; repeated document rows count as documents, repeated item rows once.
    Items are searched in blocks whose text a task can hold, so their number is
    not bounded.
    """
    scratch = ScratchTables(docs.sparkSession, "lexical-search")
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    items = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // BLOCK_CHARS))
    block, answers = F.pmod(F.xxhash64("item", "text"), F.lit(blocks)), []
    for number in range(blocks):
        rows = items.where(block == number).collect()
        names = docs.sparkSession.createDataFrame(
            [(i, row.item) for i, row in enumerate(rows)],
            T.StructType([T.StructField("item", T.IntegerType()), T.StructField("name", items.schema["item"].dataType)]))
        best = _search_block(scratch, docs, rows, most).join(F.broadcast(names), "item")
        answers.append(scratch.keep(best.select(F.col("name").alias(item), "rank", F.col("key").alias(key), "score"),
                                    "answers"))
    return scratch.finish(reduce(DataFrame.unionByName, answers))
