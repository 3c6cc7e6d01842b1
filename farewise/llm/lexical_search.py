"""Ranked search of documents by the words of each query, with exact scores.

A term is a run of ASCII letters, digits and other than ASCII characters; only A to Z are
lower-cased.  Rare terms weigh more, repeats add less and less, and long documents are
scored a little lower.  Scores are whole numbers, so they are equal on every machine.

Each task searches its own documents for all queries.  For one query, the short posting
lists are added up into accumulators.  These then act as one more list, with a bound of its
own, while the search goes through the documents in order: documents that only occur in
lists whose bounds together stay below the current k-th best score are skipped, and a long
list is only looked up for documents that can still get in.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewise.llm.words import Words, split_words, text_slices, work_table

#: Bytes of query text searched for in one pass over the documents, and postings that a task holds.
QUERY_BYTES, POSTINGS = 16 << 20, 4 << 20
#: Documents scored together, and the share of a task's documents that short lists may add up to.
STEP, SHORT = 4096, 1 / 16

#: For each byte: itself in lower case if it belongs to a term, else a blank.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def split_terms(texts: pa.Array) -> Words:
    """The terms of texts without NULLs."""
    validity, offsets, data = texts.buffers()
    plain = pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES)) if data else data
    return split_words(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, plain], offset=texts.offset))


def _count_terms(vocabulary: pa.Array):
    """For each document with terms: its length, and which terms of ``vocabulary`` it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = split_terms(batch["text"])
            known = pc.fill_null(pc.index_in(found.vocabulary, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            n = found.counts()
            term, doc = known[found.codes], np.repeat(np.arange(len(n)), n)
            pair, times = np.unique((doc * len(vocabulary) + term)[term >= 0], return_counts=True)
            doc, term = np.divmod(pair, max(len(vocabulary), 1))
            offsets = pa.array(np.searchsorted(doc, np.arange(len(n) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (term, times)]
            out = pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "times"])
            yield out.filter(pa.array(n > 0))

    return run


class Postings:
    """The posting lists of some documents: for each term, the places of its documents and what it adds to their score."""

    def __init__(self, batch: pa.Table, weights: np.ndarray, n_docs: int, n_all: int):
        self.ids = batch["doc_id"].to_numpy()
        length = 25 + 75 * batch["n_terms"].to_numpy() * n_docs // n_all
        terms = batch["terms"].combine_chunks()
        doc = np.repeat(np.arange(len(self.ids)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
        term = terms.flatten().to_numpy(zero_copy_only=False)
        times = batch["times"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(term, kind="stable")
        self.docs, times = doc[order], times[order]
        self.adds = weights[term[order]] * (1_000_000_000 * times // (1000 * times + 8 * length[self.docs]))
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def lists(self, query: dict[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The lists of a query's terms, shortest first; the short ones are added up into one."""
        spans = sorted((int(self.starts[t + 1] - self.starts[t]), int(self.starts[t]), times) for t, times in query.items())
        lists = [(self.docs[a : a + n], self.adds[a : a + n] * times) for n, a, times in spans if n]
        total = np.cumsum([len(docs) for docs, _ in lists])
        n_short = int(np.searchsorted(total, max(64, SHORT * len(self.ids)), side="right"))
        if n_short > 1:
            docs, adds = (np.concatenate(part) for part in zip(*lists[:n_short]))
            order = np.argsort(docs, kind="stable")
            docs, adds = docs[order], adds[order]
            first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
            lists[:n_short] = [(docs[first], np.add.reduceat(adds, first))]
        return lists

    def search(self, query: dict[int, int], k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and document ids among these documents and those already in ``best``."""
        lists = sorted(((int(adds.max()), docs, adds) for docs, adds in self.lists(query)), key=lambda entry: entry[0])
        reach = np.cumsum([bound for bound, _, _ in lists])  # what the lists up to each one can add together
        for start in range(0, len(self.ids) if lists else 0, STEP):
            least = best[0][-1] if len(best[0]) == k else 1
            optional = int(np.searchsorted(reach, least, side="left"))
            if optional == len(lists):
                break
            score = np.zeros(min(STEP, len(self.ids) - start), np.int64)
            for _, docs, adds in lists[optional:]:
                a, b = np.searchsorted(docs, (start, start + STEP))
                score[docs[a:b] - start] += adds[a:b]
            found = np.flatnonzero(score)
            score = score[found]
            for at in range(optional - 1, -1, -1):
                able = score + reach[at] >= least
                found, score = found[able], score[able]
                _, docs, adds = lists[at]
                place = np.minimum(np.searchsorted(docs, found + start), len(docs) - 1)
                score = score + np.where(docs[place] == found + start, adds[place], 0)
            able = score >= least
            if able.any():
                ids, score = np.concatenate([best[1], self.ids[found[able] + start]]), np.concatenate([best[0], score[able]])
                order = np.lexsort((ids, -score))[:k]
                best = score[order], ids[order]
        return best


def _search_all(queries: list[dict[int, int]], weights: np.ndarray, n_docs: int, n_all: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def search(held: list[pa.RecordBatch]) -> None:
            postings = Postings(pa.Table.from_batches(held), weights, n_docs, n_all)
            best[:] = [postings.search(query, k, found) for query, found in zip(queries, best)]

        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n += len(batch["terms"].flatten())
            if n > POSTINGS:
                search(held)
                held, n = [], 0
        if held:
            search(held)
        query = np.repeat(np.arange(len(queries)), [len(score) for score, _ in best])
        ids, score = (np.concatenate([found[i] for found in best]) for i in (1, 0))
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids, pa.int64()), pa.array(score, pa.int64())], ["query", "doc_id", "score"])

    return run


def _ranked(documents: DataFrame, asked: list[tuple], id_type: str, k: int) -> DataFrame:
    """The ranking of the queries ``asked``, pairs of id and text."""
    spark = documents.sparkSession
    found = split_terms(pa.array([text or "" for _, text in asked], pa.string()))
    codes = np.split(found.codes, found.starts[1:-1])
    queries = [dict(Counter(own.tolist())) for own in codes]
    docs = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = work_table(docs.mapInArrow(_count_terms(found.vocabulary), "doc_id long, n_terms long, terms array<int>, times array<int>"))
    n_docs, n_all = index.agg(F.count("*"), F.sum("n_terms")).first()
    # At most one row for each term of the queries.
    holding = dict(map(tuple, index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(found.vocabulary))], np.int64)
    scored = index.mapInArrow(_search_all(queries, weights, n_docs, n_all, k), "query int, doc_id long, score long")
    ranked = scored.withColumn("rank", F.expr("cast(row_number() over (partition by query order by score desc, doc_id) as int)")).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(asked)], f"query int, item_id {id_type}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query.

    ``documents`` needs ``doc_id, text`` and ``queries`` ``item_id, text``.  Returns
    ``item_id, rank, doc_id, score``, ties to the smaller ``doc_id``.

    Texts that are NULL, empty or without terms match nothing and don't count as
    documents; nor do rows without a ``doc_id``.  Rows that repeat a ``doc_id`` are documents
    of their own.  Of equal queries one is answered; different texts under one
    ``item_id`` are ranked one by one.  A term repeated in a query counts each time.  Queries
    are answered in groups of about 16 MB of text, each with one pass over the documents.
    """
    asked = queries.select("item_id", "text").where("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / QUERY_BYTES))
    id_type = queries.schema["item_id"].dataType.simpleString()
    ranked = None
    for group in range(groups):
        own = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text")
        part = _ranked(documents, [tuple(r) for r in own.collect()], id_type, k)
        ranked = part if ranked is None else ranked.unionByName(part)
    return ranked


def benchmark_matches(spark, location: str) -> DataFrame:
    """The ten documents that share most with each item of the ``benchmark`` table."""
    return search(spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/benchmark.parquet"))
