"""Text operators against brute-force versions, library results and held-out accuracy.

All texts are made up for the tests.
"""

import os
import random
import re

import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from paddock.llm import bpe, language, line_dedup, mixing, quality, queries, simhash
from paddock.llm.token_counts import TokenTree, count_through_edits, load

DOCS = "doc_id long, text string, source string, size string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = ["", None, " ", "aaaaaaaaaaaa", "Don't STOP", "ΑΣ Σ.", "é １２ ½", "a\x1cb", "<|endoftext|>x", "w " * 5000]


def test_bpe_equals_the_tokenizers_library(spark):
    docs = spark.createDataFrame([(i, t, "s", "kept") for i, t in enumerate(ODD)], DOCS)
    rows = bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY).orderBy("doc_id").collect()
    at_once = bpe.encode_and_decode(docs, VOCABULARY).orderBy("doc_id").collect()
    assert [(r.token_ids, r.decoded) for r in at_once] == [(r.token_ids, r.decoded) for r in rows]
    reference = Tokenizer.from_file(VOCABULARY)
    for row, text in zip(rows, ODD, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.size == "kept"
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)


def test_edited_counts_equal_a_fresh_count(spark):
    counter, rng = load(RANKS), random.Random(1)
    parts = ["a", "b ", " ", "  ", "\n", "don't", "'s", "'re", "'ll", "'", "!'v", "e", "12", "!?", "é", "ab cd ", "x" * 30]
    for _ in range(200):
        text = "".join(rng.choices(parts, k=rng.choice([0, 1, 300])))
        tree = TokenTree(counter, text, *counter.chunks(pa.array([text]))[0])
        for _ in range(4):
            at, removed = rng.randint(0, len(text)), rng.choice([0, 1, 50])
            added = "".join(rng.choices(parts, k=rng.choice([0, 3, 200])))
            tree.edit(at, removed, added)
            text = text[:at] + added + text[at + removed:]
            assert tree.text() == text and tree.tokens == len(counter.encoding.encode_ordinary(text))
    rows = spark.createDataFrame([(1, None, None), (2, "ab", [(99, 5, "c"), None])],
                                 "doc_id long, text string, edits array<struct<at int, removed int, added string>>")
    got = {r.doc_id: r.edited_text for r in count_through_edits(rows, RANKS).collect()}
    assert got == {1: "", 2: "abc"}


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    base = [rng.choices("abcdefghijkl", k=400) for _ in range(12)]
    texts = [*ODD]
    for _ in range(150):
        words = list(rng.choice(base))
        words[rng.randrange(400)] = "Z"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)] + [(None, "alone here", "s", "x")], DOCS)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [rows[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert {i for i in rows if rows[i].kept} == {*group, None}


def test_line_dedup_equals_a_comparison_of_all_lines(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    base = [rng.choices(vocabulary, k=rng.choice([1, 3, 9, 30])) for _ in range(20)]
    docs = [(None, "w1 w2 w3\n\nzz", "s", "x"), (200, None, "s", "x"), (201, "", "s", "x")]
    for i in range(40):
        lines = [list(rng.choice(base)) for _ in range(rng.randint(0, 5))]
        for line in lines:
            line[rng.randrange(len(line))] = rng.choice(vocabulary)
        docs.append((i, "\n".join(map(" ".join, lines)), "s", "x"))
    for i, blank in enumerate(["\t", "\r", "\x0b", "\x0c", " \t"]):
        near = [f"{blank}t{n}" for n in range(20) if n != i]
        docs.append((50 + i, f"short line here{blank}\n{''.join(near)}\r\n{blank}\nonly{blank}{i}", "s", "x"))
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    seen, expected = [], {}
    for doc_id, text, *_ in sorted(docs, key=lambda d: -1 if d[0] is None else d[0]):
        kept = []
        for line in (text or "").split("\n"):
            words = set(re.split(r"[\x20\x09-\x0D]", line)) - {""}
            if not words or not any(len(words & o) / len(words | o) >= 0.8 for o in seen):
                kept.append(line)
            seen += [words] if words else []
        expected[doc_id] = None if text is None else "\n".join(kept)
    assert got == expected


def test_lines_near_to_one_of_a_document_without_key_go(spark):
    words = [f"w{i}" for i in range(30)]
    docs = [(None, " ".join(words), "s", "x"), (1, " ".join(words[1:]), "s", "x"), (2, "other words", "s", "x")]
    rows = line_dedup.without_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: r.text for r in rows} == {None: " ".join(words), 1: "", 2: "other words"}


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    docs = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "b", "b", "c", None]), "x") for i in range(900)]
    frame = spark.createDataFrame(docs, DOCS)
    first = mixing.mix(frame).toPandas().sort_values("doc_id")
    again = mixing.mix(frame.repartition(7)).toPandas().sort_values("doc_id")
    assert first.taken.tolist() == again.taken.tolist()
    assert (first["size"] == [len(t.split()) for _, t, *_ in docs]).all()
    assert (first.taken <= 3 * first["size"]).all()
    sizes = first.groupby("source", dropna=False)["size"].sum()
    weight = {"a": 1, "b": 2, "c": 3, None: 1}
    targets, full = {}, set()
    while True:  # share, fill up whoever would take more than three copies, and share the rest
        left = sizes.sum() - sum(3 * sizes[s] for s in full)
        total = sum(weight[s if isinstance(s, str) else None] for s in sizes.index if s not in full)
        targets = {s: 3 * sizes[s] if s in full else left * weight[s if isinstance(s, str) else None] / total
                   for s in sizes.index}
        over = {s for s in sizes.index if targets[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for source, rows in first.groupby("source", dropna=False):
        assert rows.target.iloc[0] == pytest.approx(next(v for s, v in targets.items() if s == source or s != s and source != source))
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 40
    places = mixing.in_training_order(mixing.mix(frame)).select("position").toPandas().position
    assert places.is_monotonic_increasing and places.between(0, 1).all()


def test_sources_without_words_are_left_out_of_the_mix(spark):
    docs = [(1, "a b c", "full", "x"), (2, "d", "full", "x"), (3, None, "bare", "x"), (4, "", "bare", "x"), (5, " ", None, "x")]
    rows = {r.doc_id: r for r in mixing.mix(spark.createDataFrame(docs, DOCS)).collect()}
    assert [(rows[i].target, rows[i].taken, rows[i].positions) for i in (3, 4, 5)] == [(0, 0, [])] * 3
    assert rows[1].target == 4 and rows[1].taken + rows[2].taken == 4
    bare = mixing.mix(spark.createDataFrame(docs[2:], DOCS)).collect()
    assert {(r.target, r.taken) for r in bare} == {(0, 0)}


def test_source_mix_lists_every_document_in_training_order(spark, sf_mid):
    rows = queries.source_mix(spark, sf_mid).collect()
    firsts = [r.positions[0] if r.positions else 2 for r in rows]
    assert firsts == sorted(firsts) and firsts[0] < 1 and firsts[-1] == 2
    assert len({r.doc_id for r in rows}) == len(rows) == spark.read.parquet(f"{sf_mid}/documents.parquet").count()


def test_models_do_well_on_rows_they_have_not_seen(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    model = language.fit(docs.where("doc_id % 5 <> 0"))
    seen = language.predict(docs.where("doc_id % 5 = 0"), model)
    assert seen.where("lang = lang_pred").count() >= 0.97 * seen.count()
    weights = quality.fit(docs, labels.where("doc_id % 5 <> 0"))
    scored = quality.score(docs, weights).join(labels.where("doc_id % 5 = 0"), "doc_id")
    assert scored.where("(score >= 0.3) = (quality = 1)").count() >= 0.93 * scored.count()
    odd = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(ODD)], DOCS)
    assert {r.lang_pred for r in language.predict(odd.where("doc_id < 3"), model).collect()} == {"und"}
    assert quality.score(odd, weights).where("score BETWEEN 0 AND 1").count() == len(ODD)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert bpe.encode(none, VOCABULARY).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert quality.score(none, quality.fit(none, labels)).count() == 0
    assert language.predict(none, language.fit(none.selectExpr("*", "source AS lang"))).count() == 0
