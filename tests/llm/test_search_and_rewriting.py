"""Lexical search, credentials and fill-in-the-middle text against plain restatements of each.

All texts are made up for the tests; no credential in them is real.
"""

import hashlib
import math
import random
import re

import pytest

from paddock.llm import credentials, fill_in_middle, lexical_search

DOCS = "doc_id long, text string, units string, score string"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items):
    """Each item's 20 best documents, computed document by document."""
    held = [(key, _terms(text)) for key, text, *_ in docs]
    held = [(key, terms) for key, terms in held if terms]
    n, length = len(held), sum(len(terms) for _, terms in held)
    spread = {}
    for _, terms in held:
        for t in set(terms):
            spread[t] = spread.get(t, 0) + 1
    rows = []
    for item, text in items:
        scored = []
        for key, terms in held:
            m = 75 + 25 * len(terms) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * spread.get(t, 0) + 1)))
                        * (10 ** 9 * terms.count(t) // (1000 * terms.count(t) + 12 * m)) for t in _terms(text))
            if score > 0:
                scored.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:20], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block", [4_000_000, 60])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(lexical_search, "CLASSES_AT_ONCE", 7)
    monkeypatch.setattr(lexical_search, "STRETCH", 50)
    rng = random.Random(7)
    words = ["the", "The", "of", "é", "É", "x1", "a\x85b", "zz", "one", "two", "rare", "K", "½"]
    texts = [None, "", "...", "rare", *[" ".join(rng.choices(words, k=rng.choice([1, 3, 8, 40]))) for _ in range(150)]]
    texts += ["the one of two"] * 60 + ["The, one; OF two!"] * 10 + ["the " * 900]
    docs = [(i * 3, t, "u", "s") for i, t in enumerate(rng.sample(texts, len(texts)))]
    items = [(1, "the one of two"), (2, "rare rare é"), (3, "unseen words"), (4, None), (5, ""), (6, "K zz ½ x1 É THE")]
    found = lexical_search.search(spark.createDataFrame(docs, DOCS).repartition(5),
                                  spark.createDataFrame(items + items[:1], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == _ranked(docs, items)


def test_search_of_nothing_and_of_documents_without_key(spark):
    none, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(none, items).count() == 0
    docs = spark.createDataFrame([(None, "a", "", ""), (7, "a", "", ""), (None, "a", "", ""), (8, "c", "", "")], DOCS)
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert [(r.rank, r.doc_id) for r in lexical_search.search(docs, items).orderBy("rank").collect()] == [
        (1, 7), (2, None), (3, None)]


def _plain_spans(text):
    """Spans of the plain kinds by three expressions, without any linking."""
    kinds = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             "access": ("AKIA[A-Z0-9]+", 0, 16), "hex": ("[0-9a-f]+", 0, 32)}
    return sorted(((m.start(), list(kinds).index(kind), f"{kind}:{m.start()}:{m.end()}")
                   for kind, (pattern, group, least) in kinds.items()
                   for m in re.finditer(pattern, text, re.A | (re.I if kind == "assign" else 0)) if len(m[group]) >= least))


def _spans(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "u", "s") for i, t in enumerate(texts)], DOCS)
    found = credentials.find(docs, column="score", **options).orderBy("doc_id")
    return [[f"{s.kind}:{s.start}:{s.end}" for s in r.score] for r in found.collect()]


def test_plain_credentials_equal_a_search_by_expressions(spark):
    rng = random.Random(8)
    pieces = ["password", "PassWord", "token", "api_key", "APIKEY", "ſecret", "=", ": ", '"', "'", " ", "é", "\n", "AKIA",
              "ABCD1234", "0123456789abcdef", "abcdefgh", "x", "=token=", "AKIAAKIA", "𝄞", "K", ".", "==" , "user=me "]
    texts = [None, "", "ab" * 5000, *["".join(rng.choices(pieces, k=rng.choice([3, 10, 40]))) for _ in range(400)]]
    for text, spans in zip(texts, _spans(spark, texts), strict=True):
        plain = [s for s in spans if s.split(":")[0] in credentials.STRONG]
        assert plain == [s for *_, s in _plain_spans(text or "")]


def test_weak_candidates_count_only_beside_their_complements(spark):
    account, opaque, endpoint = "user: ada.b", "qP4xV9" * 4, "https://db.example/x"
    kinds = lambda text: [s.split(":")[0] for s in _spans(spark, [text])[0]]
    assert kinds(account) == kinds(opaque) == kinds(endpoint) == kinds(f"{opaque} {endpoint}") == []
    assert kinds(f"{account} at {endpoint}") == []
    assert kinds(f"{account}, {opaque}") == ["account", "opaque"]
    assert kinds(f"{endpoint} {account}, {opaque}") == ["endpoint", "account", "opaque"]
    assert kinds(f"{account} {'-- ' * 100} {opaque}") == []
    assert kinds(f"user={opaque}") == []  # one string is not its own complement
    assert kinds(f"AKIA{'Z9' * 8} {opaque}") == ["access", "opaque"]
    assert kinds(f"{account} password={opaque}") == ["account", "assign"]
    # Parts of different texts never belong together.
    assert _spans(spark, [account, opaque] * 20) == [[]] * 40


def test_rearranged_text_equals_a_plain_restatement_and_is_restored(spark):
    rng = random.Random(9)
    texts = [None, "", "a", "<P>", "x <M> y", "<", "<S", "é𝄞\x00\n", "word " * 9000, *[
        "".join(rng.choices(["ab", "Z", "é", "1", " ", "<", "S>", "\n", "𝄞"], k=rng.randint(1, 30))) for _ in range(300)]]
    docs = spark.createDataFrame([(i, t, "u", "s") for i, t in enumerate(texts)] + [(None, "no key", "u", "s")], DOCS)
    rows = fill_in_middle.rearrange(docs.repartition(3)).withColumn("back", fill_in_middle.restored()).collect()
    forms = set()
    for row in rows:
        text = row.text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        assert row.units == len(units) and row.back == text and row.score == "s"
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"} and len(rows) == len(texts) + 1
    assert fill_in_middle.rearrange(spark.createDataFrame([], DOCS)).count() == 0
    assert credentials.find(spark.createDataFrame([], DOCS)).count() == 0
