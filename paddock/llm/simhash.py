"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint holds, for each of 64 bits, what most hashed word shingles of a
text have there. Fingerprints within the radius agree on whole blocks of bits,
so each is looked up once for every choice of agreeing blocks. Within such a
bucket the comparison is bit-sliced: bit planes lie side by side, one machine
word holds the same bit of 64 fingerprints, carry-save counters update 64
distances at once, and words whose distances all exceed the radius are
abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.batches import sums, text_of, utf8, with_columns, words
from paddock.llm.tiles import spanning, tiled
from paddock.operators.graph import connected_components
from paddock.scratch import ScratchTables

SEED = 42
# For each byte, its eight bits moved to the lowest bit of eight byte lanes.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each text; 0 for a text without words."""
    data, bounds = utf8(texts)
    starts, ends, firsts = words(data, bounds)
    lower = data + ((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) * np.uint8(32)
    # Words end to end with one space after each, so a shingle is one slice.
    sizes = ends - starts + 1
    at = np.concatenate([[0], np.cumsum(sizes)])
    joined = lower.take(np.arange(at[-1]) + np.repeat(starts - at[:-1], sizes), mode="clip")
    joined[at[1:] - 1] = 0x20
    many = np.diff(firsts)
    counts = np.where(many > 0, np.maximum(1, many - shingle + 1), 0)
    first_of = np.concatenate([[0], np.cumsum(counts)])
    begin = np.arange(first_of[-1]) + np.repeat(firsts[:-1] - first_of[:-1], counts)
    stop = np.minimum(begin + shingle, np.repeat(firsts[1:], counts))
    view, digest = memoryview(joined.tobytes()), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], SEED) for a, b in
                          zip(at[begin].tolist(), (at[stop] - 1).tolist())), np.uint64, len(begin))
    # Bits are summed in byte lanes over runs of at most 255 shingles, then over texts.
    runs = -(-counts // 255)
    run_of = np.concatenate([[0], np.cumsum(runs)])
    run_first = np.repeat(first_of[:-1], runs) + 255 * (np.arange(run_of[-1]) - np.repeat(run_of[:-1], runs))
    run_first = np.append(run_first, first_of[-1])
    octets = hashes.view(np.uint8).reshape(-1, 8)
    most = [sums(sums(LANES[octets[:, k]], run_first).view(np.uint8).reshape(-1, 8).astype(np.int64), run_of)
            for k in range(8)]
    bits = np.concatenate(most, axis=1) * 2 > counts[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)[:, 0]


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text",
                      column: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text as a long; NULL counts as empty text."""
    def start():
        return lambda piece: [pa.array(fingerprints(text_of(piece, text), shingle).view(np.int64))]
    return with_columns(docs, T.StructType().add(column, T.LongType()), start)


def close_pairs(prints: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within the radius among fingerprints whose groups lie together.

    Compares each fingerprint with the one ``shift`` places on, for all
    fingerprints and one shift at a time; larger groups come first, so later
    shifts touch only what still has a partner.
    """
    _, inverse, sizes = np.unique(group, return_inverse=True, return_counts=True)
    order = np.lexsort((inverse, -sizes[inverse]))
    prints, inverse, size = prints[order], inverse[order], sizes[inverse[order]]
    found = [np.zeros((2, 0), np.int64)]
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    for shift in range(1, int(size.max(initial=1))):
        reach = int(np.searchsorted(-size, -shift))  # groups larger than the shift
        width = -(-reach // 64) * 64
        # One row of machine words per bit plane, holding where the two differ.
        live = np.arange(width // 64)
        over = np.zeros(len(live), np.uint64)
        counters = [np.zeros(len(live), np.uint64) for _ in range(int(radius).bit_length())]
        for first in range(0, 64, 8):
            differ = np.zeros((8, width), np.uint8)
            pair = min(reach, len(prints) - shift)
            differ[:, :pair] = (bits[:pair, first:first + 8] ^ bits[shift:shift + pair, first:first + 8]).T
            planes = np.packbits(differ, axis=1, bitorder="little").view(np.uint64)[:, live]
            for carry in planes:
                for i, counter in enumerate(counters):
                    counters[i], carry = counter ^ carry, counter & carry
                over = over | carry
            keep = ~over != 0
            if not keep.all():
                live, over, counters = live[keep], over[keep], [c[keep] for c in counters]
            if not len(live):
                break
        if len(live):
            lanes = np.stack([over, *counters])
            lanes = np.unpackbits(lanes.view(np.uint8).reshape(len(lanes), len(live), 8), axis=2, bitorder="little")
            distance = sum(lanes[i + 1].astype(np.int64) << i for i in range(len(counters)))
            row, lane = np.nonzero((lanes[0] == 0) & (distance <= radius))
            a = live[row] * 64 + lane
            a = a[a + shift < len(prints)]
            a = a[inverse[a] == inverse[a + shift]]
            found.append(np.stack([a, a + shift]))
    a, b = np.concatenate(found, axis=1)
    return order[a], order[b]


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect whatever fingerprints lie within the radius.

    ``prints`` has one row per distinct ``fingerprint`` with the ``id`` that
    stands for it. With radius + 3 blocks of bits, any two fingerprints within
    the radius agree on three blocks; each choice of three blocks is a bucket
    key.
    """
    blocks = radius + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1] - edges[i]) - 1) << edges[i] for i in chosen)
             for chosen in combinations(range(blocks), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    spread = prints.select("fingerprint", "id", F.explode(keys).alias("key")).select(
        "fingerprint", "id", F.xxhash64("key.choice", "key.bits").alias("key"))
    members = tiled(spread, "key", F.xxhash64("fingerprint"))
    tiles = (members.groupBy("key", "meet")
             .agg(F.collect_list("fingerprint").alias("fingerprints"), F.collect_list("id").alias("ids"))
             .where(F.size("ids") > 1).select("fingerprints", "ids"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            group = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            prints = lists.flatten().to_numpy().view(np.uint64)
            ids = batch.column(1).flatten().to_numpy()
            a, b = close_pairs(prints, group, radius)
            low, high = spanning(a, b, len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[low]), pa.array(ids[high])], names=["a", "b"])

    return tiles.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """The documents with ``fingerprint``, ``component_id`` and ``kept``.

    component_id is the smallest key reachable over fingerprints that differ
    in at most ``radius`` bits; kept marks one row of each component, which has
    that key. Texts without words share fingerprint 0. Rows without a key link
    nothing: they join the component of their fingerprint, or have none and
    stay if no row with a key shares it. Columns of these names are replaced.
    """
    scratch = ScratchTables(docs.sparkSession, "simhash")
    marked = scratch.keep(with_fingerprints(docs.drop("component_id", "kept"), shingle, text)
                          .withColumn("_row", F.monotonically_increasing_id()), "documents")
    prints = scratch.keep(marked.where(F.col(key).isNotNull()).groupBy("fingerprint")
                          .agg(F.min(F.struct(F.col(key).cast("long").alias("id"), "_row")).alias("first"))
                          .select("fingerprint", "first.*"), "fingerprints")
    found = connected_components(links(prints.select("fingerprint", "id"), radius))
    classes = (prints.join(found, prints["id"] == found["node"], "left")
               .select(F.col("fingerprint").alias("_print"), F.coalesce("component_id", "id").alias("component_id"),
                       F.when(F.col("component_id").isNull(), F.col("_row")).alias("_first")))
    joined = marked.join(classes, marked["fingerprint"] == classes["_print"], "left")
    kept = F.col("_print").isNull() | F.coalesce(F.col("_row") == F.col("_first"), F.lit(False))
    return joined.withColumn("kept", kept).drop("_print", "_row", "_first")
