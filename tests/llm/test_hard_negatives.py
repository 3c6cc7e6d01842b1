"""Hard negatives against a plain search over all rows.  The vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from farewise.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, block string"
OUT = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def searched(rows, step, positives=5, negatives=10):
    """All pairs compared, for rows without copies or unusable vectors."""
    whole = {i: ([math.floor(256 * v) for v in np.float32(x).tolist()], label) for i, x, label, _ in rows}
    out = []
    for a in (i for i in whole if i % step == 0):
        q, own = whole[a]
        ranked = sorted((-sum(x * y for x, y in zip(q, v)), i, label) for i, (v, label) in whole.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2] == own][:positives]:
            fitting = [(i, -t) for t, i, label in ranked if label != own and 30 * -s <= 100 * -t <= 90 * -s]
            out += [(a, p, rank, i, -s, t) for rank, (i, t) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, step):
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % step == 0)
    assert found.columns == OUT
    return sorted(map(tuple, found.collect()))


def clustered(n, seed, dims=12, groups=9):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, dims))
    x = centres[rng.integers(groups, size=n)] + 0.4 * rng.normal(size=(n, dims))
    x /= np.sqrt((x * x).sum(axis=1))[:, None]
    return [(i, v.tolist(), int(rng.integers(4)), "other") for i, v in enumerate(x)]


def test_equal_to_a_search_over_all_rows(spark):
    rows = clustered(3000, 1)
    common = rows[5][1]
    rows += [(3000 + i, common, i % 2, "other") for i in range(1500)]  # one vector that a third of the rows share
    found = mined(spark, rows, 50)
    assert found == searched(rows, 50) and len(found) > 1000


def test_cells_are_left_out_only_when_they_cannot_matter(spark):
    """Far groups must be skipped, and skipping them must not change an answer."""
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=(2000, 8)) * 0.02 + centre for centre in 3 * np.eye(8)])
    labels = rng.integers(3, size=len(x))
    books = hard_negatives.Codebooks(hard_negatives.fit_centres(x[:, :4]), hard_negatives.fit_centres(x[:, 4:]))
    index = hard_negatives.MultiIndex(np.arange(len(x)), labels, x, books)
    seen = 0
    for rows, rest in index.visit(x[0]):
        seen += len(rows)
        if rest < 8:
            break
    assert seen < len(x) / 2
    score, ids = hard_negatives.find_positives(index, 0, int(labels[0]), x[0], 5)
    every = sorted((-float(x[i] @ x[0]), i) for i in np.flatnonzero(labels == labels[0]) if i)
    assert ids.tolist() == [i for _, i in every[:5]]


def test_unusable_and_repeated_rows(spark):
    rows = clustered(400, 3)
    want = searched(rows, 20)
    odd = [(None, rows[0][1], 1, "x"), (1000, None, 1, "x"), (1020, rows[0][1], None, "x"), (1040, [float("nan")] * 12, 1, "x")]
    odd += [(1060, [None] * 12, 1, "x"), (1080, [], 1, "x"), (1100, [1.0], 1, "x"), (1120, [1e30] * 12, 1, "x"), *rows[:60]]
    assert mined(spark, rows + odd, 20) == want
    assert mined(spark, [], 20) == [] and mined(spark, rows[:1], 20) == []
