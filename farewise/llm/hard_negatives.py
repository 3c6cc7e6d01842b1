"""Hard negatives for contrastive training, mined with an inverted multi-index.

For an anchor, good negatives are rows of another label that score high, yet clearly
below a positive: nearer ones are often unlabelled positives.  Vectors are cut in two
halves, and a small codebook for each half divides the rows into cells.  An anchor
visits cells in falling order of the highest score they can hold, and stops once no
unvisited cell can change its answer, so the answers are exact.

The rows are dealt into blocks of neighbouring cells that fit in a task's memory.  A
large cell fills several blocks.  Each block is held once while all anchors pass by, so
neither side has to fit in one task.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.llm.words import work_table

#: Entries of each half's codebook, vectors that it is fitted on at most, and bytes of vectors in a block.
CENTRES, SAMPLE, BLOCK_BYTES = 16, 20_000, 64 << 20
#: Rows that an anchor scores at once.
STEP = 2048


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def fit_centres(x: np.ndarray, n: int = CENTRES, rounds: int = 8) -> np.ndarray:
    """``n`` centres of the rows of ``x`` by k-means, or every distinct row if there are fewer."""
    if not x.shape[1]:
        return np.zeros((1, 0))
    centres = np.unique(x, axis=0)
    if len(centres) <= n:
        return centres
    centres = centres[np.random.default_rng(0).choice(len(centres), n, replace=False)]
    for _ in range(rounds):
        own = nearest_centre(x, centres)
        size = np.bincount(own, minlength=n)
        sums = np.stack([np.bincount(own, weights=column, minlength=n) for column in x.T], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * (x @ centres.T), axis=1)


@dataclass(frozen=True)
class Codebooks:
    """The centres of the first and of the second half of a vector."""

    first: np.ndarray
    second: np.ndarray

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return x[..., :cut], x[..., cut:]


class MultiIndex:
    """The rows of one block, listed by cell.  Identical copies of a row count once."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, books: Codebooks):
        own = [nearest_centre(half, centres) for half, centres in zip(books.halves(x), (books.first, books.second))]
        cell = own[0] * len(books.second) + own[1]
        order = np.lexsort((x @ np.random.default_rng(1).normal(size=x.shape[1]), labels, ids, cell))
        ids, labels, x, cell = ids[order], labels[order], x[order], cell[order]
        again = (ids[1:] == ids[:-1]) & (labels[1:] == labels[:-1]) & (x[1:] == x[:-1]).all(axis=1)
        new = np.concatenate([[True], ~again])
        self.ids, self.labels, self.x, cell = ids[new], labels[new], x[new], cell[new]
        self.starts = np.searchsorted(cell, np.arange(len(books.first) * len(books.second) + 1))
        self.books, self.reach = books, []
        for half, centres, at in zip(books.halves(self.x), (books.first, books.second), np.divmod(cell, len(books.second))):
            reach = np.full(len(centres), -np.inf)  # a centre without rows is never visited
            np.maximum.at(reach, at, np.sqrt(((half - centres[at]) ** 2).sum(axis=1)))
            self.reach.append(reach)

    def visit(self, q: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows by falling bound of their cell's score with ``q``, each time with a bound on all scores still to come."""
        orders, bounds = [], []
        for half, centres, reach in zip(self.books.halves(q), (self.books.first, self.books.second), self.reach):
            used = np.flatnonzero(reach > -np.inf)
            bound = centres[used] @ half + math.sqrt(half @ half) * reach[used]
            falling = np.argsort(-bound)
            orders.append(used[falling].tolist())
            bounds.append(bound[falling].tolist())
        heap, found, n = [(-bounds[0][0] - bounds[1][0], 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(bounds[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(bounds[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))
            cell = orders[0][i] * len(self.books.second) + orders[1][j]
            first, last = self.starts[cell], self.starts[cell + 1]
            if last > first:
                found.append(np.arange(first, last))
                n += last - first
            if n and (n >= STEP or not heap):
                rest = -heap[0][0] if heap else -math.inf
                yield np.concatenate(found), rest + abs(rest) * 1e-9 + 1e-3 if heap else rest
                found, n = [], 0


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their ids, ties to the smaller id."""
    if len(score) > 4 * k:
        near = score >= np.partition(score, len(score) - k)[len(score) - k]
        score, ids = score[near], ids[near]
    order = np.lexsort((ids, -score))[:k]
    return score[order], ids[order]


def _joined(held: tuple[np.ndarray, np.ndarray], score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    return _best(np.concatenate([held[0], score]), np.concatenate([held[1], ids]), k)


_NONE = (np.zeros(0), np.zeros(0, np.int64))


def find_positives(index: MultiIndex, anchor: int, label: int, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` other rows of ``label`` with the highest scores."""
    held = _NONE
    for rows, rest in index.visit(q):
        rows = rows[(index.labels[rows] == label) & (index.ids[rows] != anchor)]
        held = _joined(held, index.x[rows] @ q, index.ids[rows], k)
        if len(held[0]) == k and held[0][-1] > rest:
            break
    return held


def find_negatives(index: MultiIndex, label: int, q: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the ``k`` rows of other labels with the highest scores inside it."""
    held, still = [_NONE] * len(windows), {w for w, (low, high) in enumerate(windows) if low <= high}
    for rows, rest in index.visit(q):
        rows = rows[index.labels[rows] != label]
        score, ids = index.x[rows] @ q, index.ids[rows]
        for w in list(still):
            low, high = windows[w]
            inside = (score >= low) & (score <= high)
            held[w] = _joined(held[w], score[inside], ids[inside], k)
            if rest < low or len(held[w][0]) == k and held[w][0][-1] > rest:
                still.remove(w)  # no unvisited cell can hold a better row for this window
        if not still:
            break
    return held


def _per_block(books: Codebooks, answer: Callable[[MultiIndex, dict], Iterator[tuple]], out: pa.Schema):
    """A task over rows sorted by block, each block's own rows before the anchors that search it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, index = None, [], None
        for batch in batches:
            place = batch["block"].to_numpy() * 2 + batch["asks"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)] if len(place) else [0]
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                if place[a] // 2 != block:
                    block, rows, index = place[a] // 2, [], None
                if place[a] % 2 == 0:
                    rows.append((part["vec_id"].to_numpy(), part["label"].to_numpy(), _vectors(part["vector"])))
                    continue
                if index is None and rows:
                    index, rows = MultiIndex(*map(np.concatenate, zip(*rows)), books), []
                if index is not None:
                    vectors = _vectors(part["vector"])
                    anchors = part.drop_columns(["vector"]).to_pylist()
                    found = [row for anchor, q in zip(anchors, vectors) for row in answer(index, anchor | {"q": q})]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * len(out), out.types)], schema=out)

    return run


def usable_rows(vectors: DataFrame, scale: int) -> tuple[DataFrame, int, int]:
    """``vec_id, label, vector`` of the rows that take part, with components in whole steps of ``1 / scale``; their dimensions and number."""
    whole = F.expr(f"transform(embedding, x -> floor({scale} * cast(x as double)))")
    finite = "label is not null and vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) <= 1.7976931348623157E308D)"
    rows = vectors.select("vec_id", "label", "embedding").where(finite)
    sizes = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dims, n = sizes or (1, 0)
    # Up to this size, sums of products are exact in double precision.
    most = math.isqrt(2**53 // dims) - 1
    rows = rows.where(F.size("embedding") == dims).where(f"forall(embedding, x -> abs({scale} * cast(x as double)) <= {most})")
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.cast("array<int>").alias("vector")), dims, n


def in_blocks(rows: DataFrame, books: Codebooks, block_rows: int) -> tuple[DataFrame, int]:
    """The rows with the number of their block, and how many blocks there are.  Cells next to each other share a block; a large cell is split by ids."""

    def with_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second = books.halves(_vectors(batch["vector"]))
                cell = nearest_centre(first, books.first) * len(books.second) + nearest_centre(second, books.second)
                yield batch.append_column("cell", pa.array(cell, pa.int32()))

    celled = work_table(rows.mapInArrow(with_cell, "vec_id long, label long, vector array<int>, cell int"))
    plan, block, filled = [], 0, 0
    for cell, n in sorted(map(tuple, celled.groupBy("cell").count().collect())):  # at most one row for each cell
        if filled and filled + n > block_rows:
            block, filled = block + 1, 0
        parts = math.ceil(n / block_rows)
        plan.append((cell, block, parts))
        block, filled = (block + parts, 0) if parts > 1 else (block, filled + n)
    places = celled.sparkSession.createDataFrame(plan, "cell int, first int, parts int")
    placed = celled.join(F.broadcast(places), "cell").withColumn("block", F.expr("first + cast(pmod(xxhash64(vec_id), parts) as int)"))
    return placed.select("block", "vec_id", "label", "vector"), block + bool(filled)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its nearest positives, the hardest negatives that are clearly below the positive.

    ``vectors`` needs ``vec_id, embedding, label``; ``is_anchor`` picks the anchors.
    Components are rounded down to multiples of ``1 / scale``, and a score is the inner
    product in these whole steps.  An anchor's positives are the ``positives`` other
    rows of its label with the highest scores.  Its negatives have another label and
    score between ``least`` and ``most`` percent of the positive.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``, at most ``negatives``
    rows for each positive, ties to the smaller id.

    Rows without an id or a label take no part; nor do vectors that are NULL, empty, hold
    NULL or non-finite parts, have another length than most, or are too large for exact
    scores.  Identical copies of a row count once; of anchors that share an id, the
    smallest vector asks.  Without anchors, positives or negatives there are no rows.
    """
    spark = vectors.sparkSession
    rows, dims, n = usable_rows(vectors, scale)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(min(SAMPLE, BLOCK_BYTES // (32 * dims))).select("vector").toArrow()
    x = _vectors(sample["vector"].combine_chunks()) if sample.num_rows else np.zeros((1, dims))
    cut = (dims + 1) // 2
    books = Codebooks(fit_centres(x[:, :cut]), fit_centres(x[:, cut:]))
    spread = math.ceil(n / (2 * spark.sparkContext.defaultParallelism))
    blocked, n_blocks = in_blocks(rows, books, max(256, min(BLOCK_BYTES // (8 * dims), spread)))

    asks = vectors.where(is_anchor).select("vec_id").distinct()
    anchors = blocked.join(asks, "vec_id", "left_semi").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")

    def search(asking: DataFrame, answer, out: str) -> DataFrame:
        extra = [c for c in asking.columns if c not in ("vec_id", "label", "vector")]
        everywhere = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks, 1) - 1)))).withColumn("asks", F.lit(1))
        both = blocked.withColumn("asks", F.lit(0)).unionByName(everywhere, allowMissingColumns=True)
        dealt = both.repartitionById(max(n_blocks, 1), "block").sortWithinPartitions("block", "asks")
        schema = pa.schema([(name, pa.int64()) for name in out.split()])
        return dealt.select("block", "asks", "vec_id", "label", "vector", *extra).mapInArrow(_per_block(books, answer, schema), ", ".join(f"{name} long" for name in out.split()))

    def alike(index: MultiIndex, a: dict) -> Iterator[tuple]:
        score, ids = find_positives(index, a["vec_id"], a["label"], a["q"], positives)
        return ((a["vec_id"], i, int(s)) for s, i in zip(score.tolist(), ids.tolist()))

    near = search(anchors, alike, "anchor_id positive_id positive_score")
    near = near.withColumn("place", F.expr("row_number() over (partition by anchor_id order by positive_score desc, positive_id)")).where(F.col("place") <= positives)
    pairs = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("pairs"))
    asking = work_table(anchors.join(pairs, "vec_id"))

    def unlike(index: MultiIndex, a: dict) -> Iterator[tuple]:
        known = [(p["positive_id"], p["positive_score"]) for p in a["pairs"]]
        windows = [(-(-least * s // 100), most * s // 100) for _, s in known]
        for (p, s), (score, ids) in zip(known, find_negatives(index, a["label"], a["q"], windows, negatives)):
            yield from ((a["vec_id"], p, s, i, int(v)) for v, i in zip(score.tolist(), ids.tolist()))

    found = search(asking, unlike, "anchor_id positive_id positive_score negative_id negative_score")
    order = "cast(row_number() over (partition by anchor_id, positive_id, positive_score order by negative_score desc, negative_id) as int)"
    return found.withColumn("rank", F.expr(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
