"""The ranked search against scores worked out one by one.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from farewise.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word) for word in TERM.findall(text or "")]


def ranked(docs, queries, k=10):
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        found = []
        for i, c in held:
            m = 100 - 75 + (75 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            found += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def frames(spark, docs, queries):
    return spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string"), spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int")


def found(spark, docs, queries):
    out = lexical_search.search(*frames(spark, docs, queries))
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, out.collect()))


def test_equal_to_scoring_every_document(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"{w}{i}" for i in range(300) for w in ("stone", "Éa", "日本", "x")]
    chance = [1 / (1 + i) for i in range(len(words))]
    docs = [(i, rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, chance, k=rng.choice([1, 20, 80, 300])))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(700)]  # a third of the documents are copies, so many scores tie
    docs += [(5000, None), (5001, ""), (5002, "?! \t"), (None, docs[3][1]), (5003, "stone1 " * 30_000)]
    queries = [(i, " ".join(rng.choices(words, chance if i % 2 else None, k=25))) for i in range(20)]
    queries += [(50, docs[7][1]), (51, "stone1 stone1 STONE1"), (52, None), (53, ""), (54, "unknown")]
    assert found(spark, docs, queries) == ranked(docs, queries)
    plain = frames(spark, docs, queries)
    # In many small steps, every bound is put to use; in two groups, queries are split.
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 5000)
    assert sorted(map(tuple, lexical_search.search(*plain).collect())) == ranked(docs, queries)


def test_small_steps_skip_documents_safely():
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(5)
    docs = [np.flatnonzero(rng.random(30) < 1 / (1 + np.arange(30))) for _ in range(2000)]
    table = pa.table({"doc_id": range(2000), "n_terms": [max(len(d), 1) for d in docs], "terms": pa.array(docs, pa.list_(pa.int32())), "times": pa.array([rng.integers(1, 4, len(d)) for d in docs], pa.list_(pa.int32()))})
    weights = np.arange(30) ** 2 * 10
    postings = lexical_search.Postings(table, weights, 2000, 8000)
    query = {t: 1 + t % 2 for t in range(0, 30, 3)}
    every = np.zeros(2000, np.int64)
    for t, times in query.items():
        a, b = postings.starts[t : t + 2]
        every[postings.docs[a:b]] += times * postings.adds[a:b]
    want = sorted(zip((-every).tolist(), range(2000)))[:10]
    old = lexical_search.STEP
    try:
        for step in (7, 64, 4096):
            lexical_search.STEP = step
            score, ids = postings.search(query, 10, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
            assert [(-s, i) for s, i in zip(score.tolist(), ids.tolist())] == want
    finally:
        lexical_search.STEP = old


def test_no_documents_or_no_queries(spark):
    assert found(spark, [], [(1, "a")]) == found(spark, [(1, "a")], []) == found(spark, [(1, None)], [(1, "a")]) == []
    docs = [(1, "a b"), (1, "a b"), (2, "c")]
    assert found(spark, docs, [(1, "a"), (1, "a"), (2, "zz")]) == ranked(docs, [(1, "a")])
