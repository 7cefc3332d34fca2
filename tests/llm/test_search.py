"""Text search, vector search and spelling variants against plain models. All texts and vectors are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfline.llm import lexical_search, queries, spelling, vector_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def best_documents(docs, items, k=10):
    """Score every document for every item, one by one."""
    terms = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    sizes = [c.total() for _, c in terms]
    n_docs, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(t for _, c in terms for t in c)
    out = set()
    for item in {i for i, t in items if i is not None and t is not None}:
        best = {}
        for text in {t for i, t in items if i == item and t is not None}:
            wanted = Counter(TERM.findall(lower(text)))
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in wanted}
            for (i, c), size in zip(terms, sizes, strict=True):
                m = 25 + 75 * size * n_docs // max(total, 1)
                score = sum(r * weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, r in wanted.items())
                if score > 0 and i is not None:
                    best[i] = max(score, best.get(i, 0))
        ranked = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k]
        out |= {(item, r, i, s) for r, (i, s) in enumerate(ranked, 1)}
    return out


@pytest.fixture
def small_blocks(monkeypatch):
    """Make segments, blocks and balls small, so that few rows fill many."""
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 100_000)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 4)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 600)
    monkeypatch.setattr(vector_search, "LEAF", 4)
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 100)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 8)


def test_lexical_search_equals_scoring_all(spark, small_blocks):
    rng = random.Random(3)
    vocabulary = [f"w{int(rng.expovariate(0.02))}" for _ in range(400)] + ["É", "Été", "W1", "a_b"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[0][1]) for i in range(60)] + [(5, "w1 again"), (None, docs[1][1]), (-3, ""), (-4, None), (-5, " .,\n"), (-6, "w3 " * 100_000)]
    items = [(f"i{i}", text(rng.choice([1, 4, 40]))) for i in range(30)] + [("twice", docs[0][1]), ("twice", "w1 w2"), ("i0", None), (None, "w1"), ("none", "?"), ("rare", "nowhere")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item string, score int").repartition(3)
    wanted = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, id int")
    got = lexical_search.search(table, wanted)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == best_documents(docs, items)
    assert lexical_search.search(table.limit(0), wanted).count() == 0
    assert lexical_search.search(table, wanted.limit(0)).count() == 0


def test_blocks_are_skipped_only_by_their_bounds():
    rng = np.random.default_rng(2)
    impact = rng.integers(0, 900, (300, 20)) * (rng.random((300, 20)) < 0.4)
    doc, term = np.nonzero(impact)
    segment = lexical_search.Segment(np.arange(300), doc, term, impact[doc, term], 20)
    for t in range(20):
        docs, first, summary = segment.blocks_of(t)
        assert sorted(docs) == np.flatnonzero(impact[:, t]).tolist()
        assert all((impact[docs[a:b]].max(axis=0) == s).all() for a, b, s in zip(first[:-1], first[1:], summary, strict=True))


def best_vectors(vectors, wanted, k=10):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in ((i, v) for i, v in whole if wanted(i)):
        scores = {}
        for i, b in whole:
            if i != q and len(a) == len(b):
                scores[i] = max(scores.get(i, -math.inf), sum(x * y for x, y in zip(a, b, strict=True)))
        out |= {(q, r, i, s) for r, (i, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k], 1)}
    return out


def test_vector_search_equals_all_products(spark, small_blocks):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    vectors = [(i, [x + rng.gauss(0, rng.choice([0.01, 0.5])) for x in rng.choice(centres)]) for i in range(600)]
    vectors += [(1000 + i, vectors[50][1]) for i in range(40)]
    vectors += [(2000, None), (2050, [1.0, None] * 3), (2100, [math.nan] * 6), (2150, [math.inf] * 6), (None, [1.0] * 6), (2200, []), (2201, []),
                (2250, [1.0, 2.0]), (2251, [3.0, -4.0]), (7, vectors[3][1]), (2300, [0.0] * 6), (2400, [1e9] * 6)]
    table = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<double>, query_id int").repartition(3)
    rows = list(map(tuple, vector_search.search(table, table.filter("vec_id % 50 = 0")).collect()))
    assert len(rows) == len(set(rows)) and set(rows) == best_vectors(vectors, lambda i: i % 50 == 0)
    assert vector_search.search(table.limit(0), table).count() == vector_search.search(table, table.limit(0)).count() == 0


def edits_apart(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def variants(texts, least=7):
    n = Counter(w for t in texts for w in (lower(x) for x in re.findall("[A-Za-zÀ-ÿ]+", t or "")) if len(w) >= least)
    n = {w: c for w, c in n.items() if c >= 2}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and edits_apart(v, w) == 1] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return out


def test_spelling_variants_equal_comparing_all(spark, small_blocks):
    rng = random.Random(6)
    words = ["".join(rng.choice("abéÿ÷z") for _ in range(rng.choice([7, 8, 9]))) for _ in range(60)]
    texts = []
    for _ in range(300):
        own = []
        for word in rng.choices(words, weights=[3.0 ** -(i % 7) for i in range(60)], k=30):
            if rng.random() < 0.1:
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "b", "ab", "ba"]) + word[at + rng.choice([0, 1]):]
            own.append(rng.choice([word, word, word.upper() if word.isascii() else word]))
        texts.append(rng.choice([" ", "-", "1"]).join(own))
    texts += [None, "", "short", "x" * 50_000 + " " + "x" * 50_001, "x" * 50_000 + " " + "x" * 50_001]
    # A chain of three spellings, each ten times as frequent as the one before.
    texts += ["chainedq " * 2, "chainedqq " * 20, "chainedqqq " * 200]
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    rows = list(map(tuple, spelling.find_variants(table).collect()))
    expected = variants([t for t in texts if not t or len(t) < 50_000]) | {("x" * n, None, "x" * n, 2, 1, None) for n in (50_000, 50_001)}
    assert len(rows) == len(expected) and set(rows) == expected
    assert ("chainedq", "chainedqq", "chainedqqq", 2, 1, 20) in expected
    assert spelling.find_variants(table.limit(0)).count() == 0


def test_search_jobs_over_tables(spark, data_root):
    """The registered jobs on the small tables and on the odd ones."""
    for folder in ("sf0.001", "odd"):
        path = f"{data_root}/{folder}"
        docs, items = ([tuple(r) for r in spark.read.parquet(f"{path}/{t}.parquet").select(*c).collect()] for t, c in (("documents", ("doc_id", "text")), ("benchmark", ("item_id", "text"))))
        assert {tuple(r) for r in queries.rank_documents(spark, path).collect()} == best_documents(docs, items)
        vectors = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()]
        assert {tuple(r) for r in queries.find_similar_vectors(spark, path).collect()} == best_vectors(vectors, lambda i: i % 100 == 0)
