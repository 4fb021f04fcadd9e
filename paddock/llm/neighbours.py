"""Nearest neighbours by cosine with an adaptive scan over dimensions.

Vectors lie in lists around centres learnt from a bounded sample, and every
query probes the lists nearest to it. Within a list all vectors are rotated by
one random rotation, so that any leading dimensions estimate the whole
distance. Blocks of dimensions are added one at a time; after each, a
hypothesis test abandons the candidates that are, with high confidence,
farther away than what the query already has.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.batches import with_columns
from paddock.llm.vectors import by_length, matrix, some, unit
from paddock.scratch import ScratchTables

SAMPLE = 16_384
FEWEST_IN_LIST = 16  # sampled vectors that a centre is learnt from
TRIALS = 512
BLOCK = 2048


def centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means centres of a sample of unit vectors."""
    rng = np.random.default_rng(11)
    found = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = (sample @ found.T).argmax(axis=1)
        total = np.zeros_like(found)
        np.add.at(total, nearest, sample)
        norm = np.linalg.norm(total, axis=1, keepdims=True)
        found = np.where(norm > 1e-9, total / np.maximum(norm, 1e-9), found)
    return found


def how_many_lists(total: int, sampled: int) -> int:
    """Lists grow with the square root of the table, as far as the sample can tell their centres apart."""
    return max(1, min(sampled // FEWEST_IN_LIST, max(sampled // 256, int(total ** 0.5 / 3.5))))


def how_many_visits(sample: np.ndarray, middle: np.ndarray, k: int, share: float) -> int:
    """How many lists a query must visit to meet this share of its ``k`` nearest, measured within the sample.

    Neighbours within a sample are farther away than those in the whole table,
    and so are their lists: the number errs on the safe side.
    """
    if len(middle) == 1 or len(sample) <= k:
        return len(middle)
    asked = sample[np.random.default_rng(13).permutation(len(sample))[:TRIALS]]
    nearest = np.argpartition(-(asked @ sample.T), k, axis=1)[:, :k + 1]  # the query is among them
    home = (sample @ middle.T).argmax(axis=1)[nearest]
    turn = np.argsort(np.argsort(-(asked @ middle.T), axis=1, kind="stable"), axis=1)
    visit = np.sort(np.take_along_axis(turn, home, axis=1), axis=1)[:, 1:]  # its own list comes first
    return int(np.quantile(visit, share, method="higher")) + 1


def scan(queries: np.ndarray, vectors: np.ndarray, k: int, doubt: float) -> tuple[np.ndarray, ...]:
    """Query row, vector row and cosine of each query's candidates that no test abandoned.

    The first candidates are measured in full and give each query its reach;
    ``doubt`` is the number of standard errors by which an estimate must
    exceed it. Candidates no farther than the reach always remain at the end.
    """
    width = queries.shape[1]
    turn = np.linalg.qr(np.random.default_rng(7).standard_normal((width, width)))[0]
    q, v = unit(queries), unit(vectors)
    turned_q, turned_v = (q @ turn).astype(np.float32), (v @ turn).astype(np.float32)
    first = 2 - 2 * q @ v[:max(256, k)].T
    reach = np.partition(first, k - 1, axis=1)[:, k - 1] + 1e-6 if first.shape[1] >= k else np.full(len(q), np.inf)
    step = max(1, width // 4)
    head = (np.square(turned_q[:, :step]).sum(1)[:, None] + np.square(turned_v[:, :step]).sum(1)
            - 2 * turned_q[:, :step] @ turned_v[:, :step].T)
    limit = lambda seen: seen / width * (1 + doubt / np.sqrt(seen)) ** 2 if seen < width else 1.0
    a, b = np.nonzero(head <= (reach * limit(step))[:, None])
    distance = head[a, b]
    for begin in range(step, width, step):
        end = min(width, begin + step)
        gap = turned_q[a, begin:end] - turned_v[b, begin:end]
        distance = distance + np.einsum("ij,ij->i", gap, gap)
        near = distance <= reach[a] * limit(end) + 1e-5
        a, b, distance = a[near], b[near], distance[near]
    x, y = queries[a], vectors[b]
    dot = lambda m, n: np.einsum("ij,ij->i", m, n)
    return a, b, dot(x, y) / np.sqrt(dot(x, x) * dot(y, y))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
            column: str = "embedding", recall: float = 0.97, doubt: float = 2.1) -> DataFrame:
    """The ``k`` vectors found nearest to each query: query_id, rank from 1, the vector's key, score.

    Every vector is in one list. Each query visits as many as a trial on a
    sample needed to meet the share ``recall`` of the nearest: nearly all for
    directions without structure, few for clustered ones. Rank follows cosine in
    double precision, then the smaller key. A query never finds rows with its
    own key. Rows without a key and vectors without a direction take no part;
    vectors of different lengths never meet.
    """
    scratch = ScratchTables(vectors.sparkSession, "neighbours")
    pick = lambda df: by_length(df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(column).alias("v")), "v")
    rows, asked = pick(vectors), pick(queries)
    met = [n for n in rows if n in asked] or [next(iter(rows))]
    return scratch.finish(reduce(DataFrame.unionAll, [
        _nearest(scratch, rows[n], asked.get(n, rows[n].limit(0)), k, key, recall, doubt) for n in met]))


def _nearest(scratch: ScratchTables, rows: DataFrame, asked: DataFrame, k: int, key: str, recall: float,
             doubt: float) -> DataFrame:
    """The result for vectors of one length."""
    total = rows.count()
    sample = unit(some(rows, "id", "v", SAMPLE, total))
    lists = how_many_lists(total, len(sample))
    middle = centres(sample, lists) if len(sample) else np.zeros((1, 1))
    visits = how_many_visits(sample, middle, k, recall)

    def order(most):
        def run(piece):
            near = np.argsort(-(unit(matrix(piece.column(1))) @ middle.T), axis=1, kind="stable")[:, :most]
            return [pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))]
        return lambda: run

    field = T.StructType().add("lists", T.ArrayType(T.IntegerType()))
    stored = scratch.keep(with_columns(rows, field, order(1)).withColumn("list", F.explode("lists"))
                          .drop("lists"), "vectors")
    probes = scratch.keep(with_columns(asked, field, order(visits)).withColumn("list", F.explode("lists"))
                          .drop("lists"), "probes")

    def blocks(df):
        sizes = dict(df.groupBy("list").count().collect())  # one number for each list
        return F.array(*[F.lit(-(-sizes.get(i, 0) // BLOCK) or 1) for i in range(lists)])

    # A long list, or one that many queries visit, is cut into blocks; every two of them meet.
    own, other = blocks(stored), blocks(probes)
    block = lambda counts: F.pmod(F.xxhash64("id"), F.get(counts, F.col("list"))).cast("int")
    each = lambda counts: F.explode(F.sequence(F.lit(0), F.get(counts, F.col("list")) - 1))
    left = probes.withColumn("asked", block(other)).withColumn("kept", each(own))
    right = stored.withColumn("kept", block(own)).withColumn("asked", each(other))
    names = ["query_id", key, "score"]
    schema = T.StructType().add("query_id", rows.schema["id"].dataType).add(
        key, rows.schema["id"].dataType).add("score", T.DoubleType())

    def search(asked: pa.Table, kept: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        if asked.num_rows and kept.num_rows:
            ids, own = asked["id"].to_numpy(), kept["id"].to_numpy()
            vectors, found = matrix(kept["v"]), []
            for at in range(0, len(ids), 256):
                # One more than asked for, as the query's own row may be among them.
                a, b, score = scan(matrix(asked["v"].slice(at, 256)), vectors, k + 1, doubt)
                a = a + at
                other = ids[a] != own[b]
                a, b, score = a[other], b[other], score[other]
                best = np.lexsort((own[b], -score, a))
                a, b, score = a[best], b[best], score[best]
                place = np.arange(len(a)) - np.searchsorted(a, a)
                found.append((ids[a[place < k]], own[b[place < k]], score[place < k]))
            out = [np.concatenate(x) for x in zip(*found)]
        return pa.table([pa.array(x) for x in out], names=names).cast(
            pa.schema([("query_id", asked.schema.field("id").type), (key, asked.schema.field("id").type),
                       ("score", pa.float64())]))

    group = ("list", "asked", "kept")
    found = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
