"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by the reference points nearest to it, in order. Close
vectors see the same points first, so the inverted index has a list for every
two pivots, and a vector stands in the lists of its leading pivots: whoever
meets in one shares at least two. Candidates are then verified by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.batches import with_columns
from paddock.llm.tiles import spanning, tiled
from paddock.llm.vectors import by_length, matrix, some, unit
from paddock.operators.graph import connected_components
from paddock.scratch import ScratchTables

FEWEST_LEADING = 5


def choose_pivots(sample: np.ndarray, most: int, apart: float = 0.6) -> np.ndarray:
    """Up to ``most`` sampled directions with pairwise cosine below ``apart``.

    Pivots from inside one group of near copies would order themselves by
    chance and hide that the group belongs together.
    """
    chosen = np.zeros((0, sample.shape[1]))
    for row in sample:
        if len(chosen) == most:
            break
        if not len(chosen) or (chosen @ row).max() < apart:
            chosen = np.vstack([chosen, row])
    return chosen


def how_many_lead(pivots: int) -> int:
    """How many of a vector's nearest pivots name its lists.

    The more pivots there are, the closer they stand and the easier near
    vectors see them in another order; more of them then have to lead for two
    such vectors to share a list as often.
    """
    return min(pivots, max(FEWEST_LEADING, 2 + ceil(log2(pivots) / 2)))


def leading_pivots(vectors: np.ndarray, pivots: np.ndarray, leading: int) -> np.ndarray:
    """The numbers of each unit vector's nearest pivots, in ascending order."""
    near = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :leading]
    return np.sort(near).astype(np.int32)


def links_in(vectors: np.ndarray, tile: np.ndarray, seen: np.ndarray, pair: tuple[int, int],
             threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one list with a cosine of at least the threshold.

    A pair that shares more than two pivots meets in several lists and counts
    only in that of its two smallest; where two tiles meet, only pairs across
    them count.
    """
    a, b = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
    if tile.min() < tile.max():
        across = tile[a] != tile[b]
        a, b = a[across], b[across]
    shared = np.where((seen[a][:, :, None] == seen[b][:, None, :]).any(axis=2), seen[a], np.iinfo(np.int32).max)
    shared.sort(axis=1)
    here = (shared[:, 0] == pair[0]) & (shared[:, 1] == pair[1])
    return a[here], b[here]


def near_duplicates(vectors: DataFrame, key: str = "vec_id", column: str = "embedding",
                    threshold: float = 0.95) -> DataFrame:
    """Every row's key with ``n_links``, ``component_id`` and ``kept``.

    n_links counts the other rows linked directly, equal vectors included;
    component_id is the smallest key reachable; kept marks that row. Vectors
    without a direction link with nothing, others only with those as long. The number of pivots grows with the
    square root of the number of distinct vectors, so that lists grow only with
    the number of pivots that lead. Rows without a key keep NULL and link with nothing.
    """
    scratch = ScratchTables(vectors.sparkSession, "pivots")
    rows = vectors.select(F.col(key).alias("id"), F.col(column).alias("v"))
    sound = by_length(rows.where(F.col("id").isNotNull()), "v")
    matched = reduce(DataFrame.unionAll, [_linked(scratch, s, threshold) for s in sound.values()])
    lone = (rows.join(matched.select(F.col("id").alias("_id")).distinct(), F.col("id") == F.col("_id"), "left_anti")
            .select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return scratch.finish(matched.unionAll(lone).select(F.col("id").alias(key), "n_links", "component_id",
                                                        (F.col("id") == F.col("component_id")).alias("kept")))


def _linked(scratch: ScratchTables, sound: DataFrame, threshold: float) -> DataFrame:
    """The id, number of links and smallest reachable id of each vector of one length."""
    distinct = scratch.keep(sound.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
                            "distinct")
    total = distinct.count()
    wanted = max(16, int(2 * total ** 0.5))
    sample = some(distinct, "id", "v", 2 * wanted, total)
    pivots = choose_pivots(unit(sample), wanted) if len(sample) else np.zeros((1, 1))
    leading = how_many_lead(len(pivots))
    if leading < 2:  # all directions are alike: everything meets in one list
        leading, pivots = 2, np.vstack([pivots, -pivots])

    def describe():
        def run(piece):
            near = leading_pivots(unit(matrix(piece.column(0))), pivots, leading)
            return [pa.array(list(near), pa.list_(pa.int32()))]
        return run

    described = with_columns(distinct, T.StructType().add("pivots", T.ArrayType(T.IntegerType())), describe)
    two = F.array(*[F.struct(F.col("pivots")[i].alias("a"), F.col("pivots")[j].alias("b"))
                    for i, j in combinations(range(leading), 2)])
    lists = tiled(described.withColumn("list", F.explode(two)), "list", F.xxhash64("id"))
    met = (lists.groupBy("list", "meet").agg(*[F.collect_list(c).alias(c) for c in
                                             ("id", "copies", "tile", "pivots", "v")])
           .where(F.size("id") > 1).select("list.a", "list.b", "id", "copies", "tile", "pivots", "v"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(np.zeros(0, np.int64),) * 3]
            for i in range(batch.num_rows):
                first, second, ids, copies, tile, seen, v = (batch.column(c)[i] for c in range(7))
                ids, copies = ids.values.to_numpy(), copies.values.to_numpy()
                a, b = links_in(unit(matrix(v.values)), tile.values.to_numpy(),
                                matrix(seen.values).astype(np.int32), (first.as_py(), second.as_py()), threshold)
                if len(a):
                    count = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                    root = np.arange(len(ids))
                    low, moved = spanning(a, b, len(ids))
                    root[moved] = low
                    linked = count > 0
                    out.append((ids[linked], count[linked].astype(np.int64), ids[root][linked]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                             names=["node", "links", "peer"])

    found = scratch.keep(met.mapInArrow(verify, "node long, links long, peer long"), "links")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = connected_components(found, "node", "peer")
    classes = (distinct.join(linked, distinct["id"] == linked["node"], "left").drop("node")
               .join(reached, distinct["id"] == reached["node"], "left")
               .select(F.col("v").alias("_v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    return sound.join(classes, sound["v"] == classes["_v"]).select("id", "n_links", "component_id")
