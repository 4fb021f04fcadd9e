"""Vector operators against brute force, and archives by round trip; the rows are made up."""

import hashlib
import io

import numpy as np
import pytest

from paddock.llm import embedding_dedup, neighbours, warc
from paddock.llm.vectors import unit

VECTORS = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    centre = rng.standard_normal((6, 16))
    near = np.repeat(centre, 25, axis=0) + 0.04 * rng.standard_normal((150, 16))
    rows = np.concatenate([near, rng.standard_normal((600, 16)), np.repeat(centre[:1], 40, axis=0)]).astype(np.float32)
    return rows[rng.permutation(len(rows))]


def _frame(spark, vectors):
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(10_000 + 50 * i, v, "x") for i, v in enumerate(odd)], VECTORS)


def _cosines(vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return unit @ unit.T


def test_neighbours_have_high_recall_and_exact_scores(spark, vectors):
    frame = _frame(spark, vectors)
    rows = neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    cosine = _cosines(vectors)
    queries = range(0, len(vectors), 50)
    assert {r.query_id for r in rows} == set(queries) and len(rows) == 5 * len(queries)
    hits = 0
    for q in queries:
        others = np.delete(np.arange(len(vectors)), q)
        best = others[np.lexsort((others, -cosine[q, others].round(12)))[:5]]
        found = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        assert all(r.score == pytest.approx(cosine[q, r.vec_id]) for r in found)
        hits += len({r.vec_id for r in found} & set(best.tolist()))
    assert hits >= 0.9 * 5 * len(queries)


def test_few_lists_suffice_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(12)
    centre = rng.standard_normal((40, 16))
    rows = (np.repeat(centre, 100, axis=0) + 0.2 * rng.standard_normal((4000, 16))).astype(np.float32)
    visited, measure = [], neighbours.how_many_visits
    monkeypatch.setattr(neighbours, "how_many_lists", lambda total, sampled: 30)
    monkeypatch.setattr(neighbours, "how_many_visits", lambda *a: visited.append(measure(*a)) or visited[-1])
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)], VECTORS)
    found = neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    cosine = _cosines(rows)
    hits = sum(cosine[r.query_id, r.vec_id] >= np.sort(np.delete(cosine[r.query_id], r.query_id))[-5] - 1e-9 for r in found)
    assert visited[0] <= 10 and hits >= 0.9 * 5 * 80


def test_vectors_of_each_length_keep_to_themselves(spark, vectors):
    short = [(20_000, [1.0, 2.0], "x"), (20_001, [1.0, 2.0], "x"), (20_002, [2.0, -1.0], "x"), (20_003, [2.0, 4.0], "x")]
    frame = _frame(spark, vectors).unionByName(spark.createDataFrame(short, VECTORS))
    rows = {r.vec_id: r for r in embedding_dedup.near_duplicates(frame).collect()}
    assert [(rows[i].n_links, rows[i].component_id) for i in range(20_000, 20_004)] == [
        (2, 20_000), (2, 20_000), (0, 20_002), (2, 20_000)]
    found = neighbours.nearest(frame, frame.where("vec_id = 20000")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [20_001, 20_003, 20_002]


def test_embedding_links_equal_a_comparison_of_all_pairs(spark, vectors):
    rows = {r.vec_id: r for r in embedding_dedup.near_duplicates(_frame(spark, vectors)).collect()}
    linked = _cosines(vectors) >= 0.95
    label = np.arange(len(vectors))
    for _ in range(20):
        label = np.where(linked, label, len(vectors)).min(axis=1)
    assert len(rows) == len(vectors) + 5
    assert [rows[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert [rows[i].component_id for i in range(len(vectors))] == label.tolist()
    assert all(rows[i].kept and rows[i].n_links == 0 for i in rows if i >= 10_000)


@pytest.mark.parametrize("count", [450, 10_000])
def test_pairs_at_the_threshold_share_a_list_with_few_and_many_pivots(count):
    rng = np.random.default_rng(6)
    pivots, one, other = (unit(rng.standard_normal((n, 64))) for n in (count, 1000, 1000))
    aside = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    near = 0.95 * one + (1 - 0.95 ** 2) ** 0.5 * aside
    leading = embedding_dedup.how_many_lead(count)
    a, b = (embedding_dedup.leading_pivots(v, pivots, leading) for v in (one, near))
    shared = (a[:, :, None] == b[:, None, :]).sum(axis=(1, 2))
    assert (shared >= 2).mean() >= 0.99


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert neighbours.nearest(none, none).count() == 0
    assert embedding_dedup.near_duplicates(none).count() == 0


def test_archives_give_back_what_was_written(spark, scratch):
    bodies = ["<p>same</p>"] * 4 + [None, "", "é" * 3000] + [f"<p>page {i}</p>" for i in range(40)]
    pages = spark.createDataFrame([(i, f"http://x.example/{i} a", b, "x") for i, b in enumerate(bodies)]
                                  + [(None, None, "<p>same</p>", "x")], "page_id long, url string, html string, key string")
    written = warc.write_archives(pages, f"file://{scratch}/warc")
    rows = {r.key: r for r in warc.read_archives(written, f"file://{scratch}/warc").collect()}
    assert len(rows) == len(bodies) + 1
    for i, body in enumerate(bodies):
        payload = (body or "").encode()
        last = max(j for j, b in enumerate(bodies) if (b or "") == (body or ""))
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == warc.digest_of(hashlib.sha1(payload).digest())
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == last else ("revisit", last))
        assert rows[i].payload == (payload if i == last else None)
    assert rows[None].refers_to == 3


def test_damaged_archives_are_refused():
    record = warc.write_record(-7, "http://x.example/", b"hello", None, "2024-01-01T00:00:00Z")
    assert warc.read_record(record)["key"] == -7
    for damaged in (record[:-1], record.replace(b"hello", b"hullo"), record.replace(b"WARC-Date", b"WARC-Then"), b"x"):
        with pytest.raises(ValueError):
            warc.read_record(damaged)
    with pytest.raises(ValueError):
        list(warc.frames(io.BytesIO(b"\x5d\x2a\x4d\x18\xff\x00\x00\x00short")))
