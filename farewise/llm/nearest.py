"""Exact nearest neighbours by cosine: a block matrix join with integer tiles.

Queries and rows are dealt into a grid of cells; each cell compares one group of
queries with one group of rows.  Vectors are rounded to 8-bit integers, whose
tile products are cheap and come with a bound on the rounding error.  Only rows
whose upper bound reaches the k-th best lower bound are computed again in double
precision.  The best of all cells are merged.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a cell's two sides, and of a tile.
CELL_ROWS, CELL_QUERIES, TILE = 65_536, 8_192, 64


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks()
    values = values.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1) if table.num_rows else values.reshape(0, 0)


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers (kept as floats, exact in products), their scale, and their summed size."""
    unit = x / np.sqrt((x * x).sum(axis=1))[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    # Sums of products of 8-bit integers stay exact in single precision up to 1,040 dimensions.
    return whole.astype(np.float32 if x.shape[1] <= 1040 else np.float64), scale, np.abs(whole).sum(axis=1)


def _cell(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if queries.num_rows and rows.num_rows:
            ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            x, y = _matrix(rows).astype(np.float64), _matrix(queries).astype(np.float64)
            long_x, long_y = np.sqrt((x * x).sum(axis=1)), np.sqrt((y * y).sum(axis=1))
            (qx, sx, ax), (qy, sy, ay) = _rounded(x), _rounded(y)
            for first in range(0, len(y), TILE):
                last = min(len(y), first + TILE)
                about = (qy[first:last] @ qx.T) * (sy[first:last, None] * sx)
                error = (0.5 * (ay[first:last, None] + ax) + 0.25 * x.shape[1]) * (sy[first:last, None] * sx) + 1e-6
                other = own[first:last, None] != ids
                low = np.where(other, about - error, -np.inf)
                if len(ids) > k:
                    least = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k]
                else:
                    least = np.full(last - first, -np.inf)
                maybe = other & (about + error >= least[:, None])
                for i in range(last - first):
                    at = np.flatnonzero(maybe[i])
                    score = (x[at] * y[first + i]).sum(axis=1) / (long_x[at] * long_y[first + i])
                    best = heapq.nsmallest(k, zip((-score).tolist(), ids[at].tolist()))
                    out += [(int(own[first + i]), v, -s) for s, v in best]
        q, v, s = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row that ``is_query`` picks, its ``k`` nearest other rows by cosine.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Returns ``query_id, rank,
    vec_id, score``, ties to the smaller ``vec_id``.  Vectors that are NULL,
    empty, zero, or hold NULL or non-finite parts take no part; nor do those
    whose length differs from the most common one or whose ``vec_id`` is NULL.  Rows with the query's own id
    are not its neighbours.  With fewer than ``k`` others, all are returned.
    """
    usable = "forall(vector, v -> v is not null and not isnan(v) and abs(v) <= 1.7976931348623157E308D) and exists(vector, v -> v <> 0)"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")).where(usable).where("vec_id is not null")
    sizes = rows.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).orderBy(F.desc("n"), "d").first()
    dims, n, q = sizes or (0, 0, 0)
    rows = rows.where(F.size("vector") == dims)
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    down, across = max(1, math.ceil(q / CELL_QUERIES)), max(2 * parallel, math.ceil(n / CELL_ROWS))

    def dealt(df: DataFrame, own: str, own_cells: int, other: str, other_cells: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_cells - 1)))
        return df.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(own_cells)).cast("int").alias(own), every.alias(other))

    asked = dealt(rows.where("asks"), "down", down, "across", across).groupBy("down", "across")
    found = asked.cogroup(dealt(rows, "across", across, "down", down).groupBy("down", "across")).applyInArrow(_cell(k), "query_id long, vec_id long, score double")
    order = "row_number() over (partition by query_id order by score desc, vec_id)"
    return found.withColumn("rank", F.expr(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, location: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector of the ``embeddings`` table."""
    return nearest(spark.read.parquet(f"{location}/embeddings.parquet"), F.expr("vec_id % 50 = 0"))
