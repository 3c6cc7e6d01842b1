"""Near-duplicate documents: an exact Jaccard join on word shingles with count-vector trees.

Two documents link when the Jaccard similarity of their shingle sets reaches
the threshold; linked documents form groups.  The join finds every link that
joins two groups, without comparing all pairs:

1.  Equal sets are one class with one representative.
2.  Shingles are hashed into ``GROUPS`` groups; the counts per group are the
    point of a document.  The summed minima of two points bound their overlap.
3.  Two sets that are similar enough share one of their rarest shingles (the
    first ``n - ceil(t n) + 1`` in one common order).  Each shared rare shingle
    holds a tree of the points of its documents: leaves of at most ``LEAF``
    points with their largest counts.  Leaf pairs, then point pairs, whose bound
    is too small are passed over.
4.  Surviving pairs are verified on the full sets.

Before the trees are searched, each document is verified against one document of
each shared shingle.  That joins groups of thousands of near copies with as many
checks as they have members; the trees then search only between groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewise.llm.components import components
from farewise.llm.words import grown, mixed, shingle_sets, text_slices, work_table

#: Groups that shingles are hashed into; the dimensions of a document's point.
GROUPS = 128
#: Most points in a leaf.  Shingles shared by no more documents than that need no tree.
LEAF = 64
#: The low bits of a shared shingle's hash hold the size band of its set.
BAND = np.uint64(63)
#: Largest count of a group.  Pairs of sets so large that counts may reach it are always verified.
MOST = 32_767
#: Frequent shingles that the common order puts last.  It only decides which shared shingle finds a pair.
FREQUENT = 1 << 17
#: Bits of the filter that picks the documents whose sets are needed; false hits are dropped by a join.
FILTER_BITS = 1 << 23

_DESCRIBED = "doc_id long, n_shingles int, set_a long, set_b long, counts array<smallint>, token long, n_docs long"


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _marks(found: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit marks of a set; equal sets have equal marks."""
    with np.errstate(over="ignore"):
        return int(_signed(found.sum(dtype=np.uint64)[None])[0]), int(_signed(np.bitwise_xor.reduce(mixed(found + np.uint64(7)))[None])[0])


def _described(size: int):
    def run(batches):
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int32()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("counts", pa.list_(pa.int16())), ("token", pa.int64()), ("n_docs", pa.int64())])
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"), size)
            marks = [_marks(s) if len(s) else (0, 0) for s in sets]
            points = [np.minimum(np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS), MOST).astype(np.int16) for s in sets]
            k = len(sets)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int32()),
                pa.array([m[0] for m in marks], pa.int64()), pa.array([m[1] for m in marks], pa.int64()),
                pa.ListArray.from_arrays(np.arange(k + 1, dtype=np.int32) * GROUPS, np.concatenate(points)),
                pa.nulls(k, pa.int64()), pa.nulls(k, pa.int64()),
            ], schema=schema)
            token, n = np.unique(np.concatenate(sets), return_counts=True)
            token, n = token[n >= 2], n[n >= 2]
            none = [pa.nulls(len(token), f.type) for f in list(schema)[:5]]
            yield pa.RecordBatch.from_arrays([*none, pa.array(_signed(token)), pa.array(n.astype(np.int64))], schema=schema)

    return run


def _postings(size: int, percent: int, buckets: int, tokens: np.ndarray, order: np.ndarray):
    """Rows of packed (shingle, set) pairs for the rarest shingles of each set; ``order``: rank of a frequent shingle."""

    def run(batches):
        seen: set[tuple[int, int]] = set()
        schema = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("pairs", pa.binary())])
        for part in text_slices(batches):
            entries = []
            for found in shingle_sets(part.column("text"), size):
                n = len(found)
                if not n or (mark := _marks(found)) in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(mark)
                most = n - (percent * n + 99) // 100 + 1
                rank = np.zeros(n, dtype=np.int64)
                if len(tokens):
                    at = np.searchsorted(tokens, found)
                    at[at == len(tokens)] = 0
                    rank = np.where(tokens[at] == found, order[at], 0)
                first = np.argsort(rank, kind="stable")[:most]
                # The last band holds all larger sets, so neighbouring sizes never lie more than a band apart.
                band = np.uint64(min(63, int(math.log(n) / math.log(100 / percent)))) if percent < 100 else np.uint64(0)
                one = np.empty((most, 3), dtype=np.uint64)
                one[:, 0], one[:, 1], one[:, 2] = found[first] & ~BAND | band, np.int64(mark[0]).view(np.uint64), rank[first] > 0
                entries.append(one)
            if not entries:
                continue
            every = np.concatenate(entries)
            # A frequent shingle is dealt out by shingle and set: no bucket holds all of it.
            known = every[:, 2] > 0
            bucket = np.where(known, mixed(every[:, 0] ^ every[:, 1]), every[:, 0] >> np.uint64(6)) % np.uint64(buckets) * np.uint64(2) + known
            at = np.argsort(bucket, kind="stable")
            every, bucket = every[at], bucket[at]
            ends = np.flatnonzero(np.concatenate([bucket[1:] != bucket[:-1], [True]])) + 1
            firsts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays([
                pa.array((bucket[firsts] // np.uint64(2)).astype(np.int32)), pa.array((bucket[firsts] % np.uint64(2)).astype(bool)),
                pa.array([every[a:b, :2].tobytes() for a, b in zip(firsts, ends)], pa.binary()),
            ], schema=schema)

    return run


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket, the (shingle, set) pairs whose shingle occurs in another set of about the same size.

    Near copies share many shingles, and all of those lead to the same pairs of
    sets.  So a shingle whose sets are all here is named after them, and shingles
    with the same sets become one.
    """
    kept = []
    for known in (False, True):
        rows = table.filter(pa.compute.equal(table["known"], known))["pairs"].to_pylist()
        pairs = np.frombuffer(b"".join(rows), dtype=np.uint64).reshape(-1, 2)
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        pairs = pairs[np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(axis=1)])] if len(pairs) else pairs
        if not known and len(pairs):
            # Sizes that differ by more than a band cannot be similar enough.
            same = (pairs[1:, 0] | BAND == pairs[:-1, 0] | BAND) & ((pairs[1:, 0] & BAND) - (pairs[:-1, 0] & BAND) <= 1)
            pairs = pairs[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        if not known and len(pairs):
            firsts = np.flatnonzero(np.concatenate([[True], pairs[1:, 0] | BAND != pairs[:-1, 0] | BAND]))
            names = mixed(np.add.reduceat(mixed(pairs[:, 1]), firsts))
            pairs[:, 0] = np.repeat(names, np.diff(np.concatenate([firsts, [len(pairs)]])))
        kept.append(pairs)
    pairs = np.concatenate(kept)
    return pa.table({"token": _signed(pairs[:, 0] | BAND), "set_a": _signed(np.ascontiguousarray(pairs[:, 1]))})


def _wanted_sets(size: int, bits: np.ndarray, kind: type):
    """The sets of the documents in a filter, each shingle as a number of ``kind``: its whole hash, or the first bits of it."""
    cut = np.uint64(64 - 8 * np.dtype(kind).itemsize)

    def run(batches):
        for part in text_slices(batches):
            at = part.column("doc_id").to_numpy() % FILTER_BITS
            part = part.filter(pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
            if part.num_rows:
                sets = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([(s >> cut).astype(kind).tobytes() for s in sets], pa.binary())], ["id", "s"])

    return run


def _point_pairs(percent: int):
    """Pairs of points of two leaves that lie in different groups and whose bound allows a link."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [np.empty((0, 2), dtype=np.int64)]
            for row in range(batch.num_rows):
                ia, na, ga, ca, ib, nb, gb, cb = (c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                both = np.minimum(ca.reshape(-1, 1, GROUPS), cb.reshape(1, -1, GROUPS)).sum(axis=2, dtype=np.int64)
                total = na[:, None].astype(np.int64) + nb
                ok = ((both * (100 + percent) >= percent * total) | (total > MOST * 8)) & (ga[:, None] != gb)
                ok &= 100 * np.minimum(na[:, None], nb).astype(np.int64) >= percent * np.maximum(na[:, None], nb).astype(np.int64)
                x, y = np.nonzero(ok)
                found.append(np.column_stack([np.minimum(ia[x], ib[y]), np.maximum(ia[x], ib[y])]))
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def _similar(percent: int, kind: type):
    """Keeps pairs whose sets ``sa`` and ``sb`` are similar enough; short numbers that only look equal count as shared."""

    def run(batches):
        for batch in batches:
            ok = []
            for x, y in zip(batch.column("sa"), batch.column("sb")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=kind) for v in (x, y))
                (u, nu), (v, nv) = (np.unique(z, return_counts=True) for z in (x, y))
                _, i, j = np.intersect1d(u, v, assume_unique=True, return_indices=True)
                both = int(np.minimum(nu[i], nv[j]).sum())
                ok.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return run


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bit for each ``id`` modulo ``FILTER_BITS``: one megabyte whatever the number of ids."""
    at = F.pmod("id", F.lit(FILTER_BITS))
    rows = ids.select(at.alias("at")).groupBy(F.expr("at div 32768").alias("block")).agg(F.expr("bitmap_construct_agg(at % 32768)").alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in rows:
        bits[row["block"] * 4096 : (row["block"] + 1) * 4096] = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
    return bits


def near_duplicate_groups(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Groups of documents joined by links of Jaccard similarity ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; further columns are
    ignored.  Returns one row for each row of ``docs``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links
    reach.  A NULL or empty text, or one of white space only, has no shingles and
    links with nothing.  Repeated rows link with each other.  A row without a
    ``doc_id`` gets the group of the documents with the same shingles, or NULL.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = work_table(docs.mapInArrow(_described(size), _DESCRIBED))
    frequent = (
        described.where("token is not null").groupBy("token").agg(F.sum("n_docs").alias("n"))
        .orderBy(F.desc("n"), "token").limit(FREQUENT).toPandas()
    )
    tokens = frequent["token"].to_numpy(np.int64).view(np.uint64)
    at = np.argsort(tokens)
    tokens, order = tokens[at], (len(tokens) - at).astype(np.int64)
    described = described.where("token is null").drop("token", "n_docs")
    classes = work_table(
        described.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles", "counts").agg(F.min("doc_id").alias("id"))
    )
    volume = classes.agg(F.sum("n_shingles")).first()[0] or 0
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(spread, math.ceil(volume * (100 - percent) / 100 * 16 / (32 << 20)))
    shared = (
        docs.mapInArrow(_postings(size, percent, buckets, tokens, order), "bucket int, known boolean, pairs binary")
        .groupBy("bucket").applyInArrow(_shared, "token long, set_a long").distinct()
    )
    shared = work_table(shared.join(grown(classes.select("set_a", "id", F.col("n_shingles").alias("n"))), "set_a").select("token", "id", "n"))
    points = grown(classes.select("id", "counts"))

    def near_size(a: str, b: str) -> str:
        return f"100L * least({a}, {b}) >= {percent}L * greatest({a}, {b})"

    def may_link(a: str, b: str, na: str, nb: str) -> str:
        """Whether the summed minima of two points leave room for the similarity."""
        return f"({na} + {nb} > {MOST * 8} or aggregate(zip_with({a}, {b}, (x, y) -> least(x, y)), 0, (s, x) -> s + x) * {100 + percent}L >= {percent}L * ({na} + {nb}))"

    def bounded(pairs: DataFrame) -> DataFrame:
        """Of ``pairs(a, na, b, nb)``, those whose points allow a link."""
        found = pairs.distinct().join(grown(points.select(F.col("id").alias("a"), F.col("counts").alias("ca"))), "a")
        found = found.join(grown(points.select(F.col("id").alias("b"), F.col("counts").alias("cb"))), "b")
        return found.where(may_link("ca", "cb", "na", "nb")).select("a", "b")

    def verified(pairs: DataFrame) -> DataFrame:
        """Of ``pairs(a, b)``, those whose full sets are similar enough; texts of other documents are only scanned.

        Two bytes of each shingle's hash show nearly all other pairs to be too different, so only links need the full sets.
        """
        for kind in (np.uint16, np.uint64):
            pairs = work_table(pairs)
            bits = _id_filter(pairs.select(F.explode(F.array("a", "b")).alias("id")))
            sets = grown(docs.where("doc_id is not null").mapInArrow(_wanted_sets(size, bits, kind), "id long, s binary"))
            compared = pairs.join(sets.selectExpr("id as a", "s as sa"), "a").join(sets.selectExpr("id as b", "s as sb"), "b")
            pairs = compared.select("a", "b", "sa", "sb").mapInArrow(_similar(percent, kind), "a long, b long")
        return work_table(pairs.distinct())

    # One document of each shared shingle against all others: the one that shares most, as an original does with its copies.
    sizes = shared.groupBy("token").agg(F.count("*").alias("m")).where("m > 1")
    weights = shared.join(grown(sizes), "token").groupBy("id").agg(F.sum("m").alias("w"))
    heads = shared.join(grown(weights), "id").groupBy("token").agg(F.max_by(F.struct("id", "n"), F.struct("w", "id")).alias("h"))
    near = bounded(shared.join(grown(heads), "token").where(f"id <> h.id and {near_size('n', 'h.n')}").select(F.col("h.id").alias("a"), F.col("h.n").alias("na"), F.col("id").alias("b"), F.col("n").alias("nb")))
    links = verified(near)
    group = components(links)

    # What is left: shared shingles whose documents are still in several groups.
    left = shared.join(grown(group), "id", "left").select("token", "id", "n", F.coalesce("component_id", "id").alias("component_id"), F.coalesce("component_id", F.lit(-1)).alias("found"))
    several = left.groupBy("token").agg(F.min("component_id").alias("lo"), F.max("component_id").alias("hi"), F.count("*").alias("m")).where("lo <> hi and m > 2").select("token", "m")
    left = work_table(left.join(grown(several), "token"))
    lists = left.where(f"m <= {LEAF}").groupBy("token").agg(F.collect_list(F.struct("id", "n", "component_id")).alias("l"))
    few = bounded(
        lists.select("l", F.explode("l").alias("p"))
        .select("p", F.explode(F.expr(f"filter(l, q -> q.id > p.id and q.component_id <> p.component_id and {near_size('q.n', 'p.n')})")).alias("q"))
        .select(F.col("p.id").alias("a"), F.col("p.n").alias("na"), F.col("q.id").alias("b"), F.col("q.n").alias("nb"))
    )
    left = left.where(f"m > {LEAF}").join(points, "id")
    leaves = work_table(
        left.withColumn("leaf", F.expr(f"(row_number() over (partition by token order by found, n, counts, id) - 1) div {LEAF}"))
        .groupBy("token", "leaf").agg(
            F.min("n").alias("n_lo"), F.max("n").alias("n_hi"), F.min("component_id").alias("g_lo"), F.max("component_id").alias("g_hi"), F.array(*[F.max(F.col("counts")[i]) for i in range(GROUPS)]).alias("box"),
            F.collect_list(F.struct("id", "n", "counts", "component_id")).alias("points"),
        )
    )
    a, b = leaves.alias("a"), leaves.alias("b")
    side = "{0}.points.id as i{0}, {0}.points.n as n{0}, {0}.points.component_id as g{0}, flatten({0}.points.counts) as c{0}"
    pairs = (
        a.join(grown(b), F.expr(f"a.token = b.token and a.leaf <= b.leaf and 100L * a.n_hi >= {percent}L * b.n_lo and 100L * b.n_hi >= {percent}L * a.n_lo"))
        .where("greatest(a.g_hi, b.g_hi) <> least(a.g_lo, b.g_lo)")
        .where(may_link("a.box", "b.box", "a.n_lo", "b.n_lo"))
        .selectExpr(*side.format("a").split(", "), *side.format("b").split(", "))
        .mapInArrow(_point_pairs(percent), "a long, b long").distinct()
    )
    group = components(links.unionByName(verified(few.unionByName(pairs).distinct())))
    final = classes.join(grown(group), "id", "left").select("set_a", "set_b", F.coalesce("component_id", "id").alias("component_id"))
    return described.join(grown(final), ["set_a", "set_b"], "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def document_groups(spark, location: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, at similarity 0.8 on five-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{location}/documents.parquet"))
