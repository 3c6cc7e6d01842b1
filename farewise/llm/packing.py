"""Packing documents into training sequences of a fixed length: concatenate and cut.

The first pass encodes the documents where they lie and notes, for each
partition, how many ids it holds.  Running sums over those totals (one row for
each partition) place every document in one endless row of ids.  The second pass
cuts that row at every multiple of the sequence length.  A document that crosses
a cut gives one piece for each sequence; only the last sequence needs padding.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewise.llm.tokenizing import SLICE_BYTES, encoder
from farewise.llm.words import text_slices, work_table

#: A piece of a document: ``input_ids`` holds its ids as little-endian 32-bit integers.
PIECE_COLUMNS = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, input_ids binary"


def _encoded(path: str, end_id: int):
    def run(batches):
        part_id, done = TaskContext.get().partitionId(), 0
        for part in text_slices(batches, SLICE_BYTES):
            starts, ids = encoder(path).encode(part.column("text"))
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            starts = starts + np.arange(len(starts))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([part_id] * part.num_rows, pa.int32()), pa.array(done + starts[:-1]),
                pa.array([ids[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary()),
            ], ["doc_id", "part", "before", "ids"])
            done += int(starts[-1])

    return run


def _cut(length: int):
    def run(batches):
        # A few documents at a time: a batch of ids is many times larger than a batch of numbers.
        for batch in (b.slice(first, 500) for b in batches for first in range(0, b.num_rows, 500)):
            rows: list[list] = [[] for _ in range(7)]
            for doc_id, at, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "at", "ids"))):
                n, first = len(ids) // 4, 0
                while first < n:
                    sequence, offset = divmod(at + first, length)
                    last = min(n, first + length - offset)
                    for column, value in zip(rows, (doc_id, first, last - first, n, sequence, offset, ids[4 * first : 4 * last])):
                        column.append(value)
                    first = last
            names = [c.split()[0] for c in PIECE_COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in rows[:6]), pa.array(rows[6], pa.binary())], names)

    return run


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` ids (``PIECE_COLUMNS``).

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.  Each
    document is its ids and ``end_id``; a NULL or empty text is the end id alone.
    Rows that repeat a ``doc_id`` are packed one by one.  An empty table gives no
    pieces.
    """
    encoded = work_table(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_encoded(tokenizer, end_id), "doc_id long, part int, before long, ids binary")
    )
    totals = encoded.groupBy("part").agg(F.max(F.expr("before + octet_length(ids) div 4")).alias("total"))
    bases = totals.select("part", F.expr("coalesce(sum(total) over (order by part rows between unbounded preceding and 1 preceding), 0L)").alias("base"))
    # The bases are one row of two numbers for each partition of the input, so every task can have them all.
    placed = encoded.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("before")).alias("at"), "ids")
    return placed.mapInArrow(_cut(length), PIECE_COLUMNS)


def sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """``(sequence_id, input_ids)``: the pieces of each sequence joined in order, the last one padded."""

    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table["offset"].to_numpy())
        ids = np.frombuffer(b"".join(table["input_ids"].take(pa.array(order)).to_pylist()), dtype="<u4").astype(np.int32)
        ids = np.pad(ids, (0, length - len(ids)), constant_values=pad_id)
        return pa.table({"sequence_id": [table["sequence_id"][0].as_py()], "input_ids": pa.array([ids], pa.list_(pa.int32()))})

    return pieces.select("sequence_id", "offset", "input_ids").groupBy("sequence_id").applyInArrow(run, "sequence_id long, input_ids array<int>")


def packed_documents(spark, location: str) -> DataFrame:
    """The pieces of the whole ``documents`` table in sequences of 2048 ids, with a checksum of each piece's ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(spark.read.parquet(f"{location}/documents.parquet"), vocabulary)
    return pieces.withColumn("ids_crc32", F.crc32("input_ids")).drop("input_ids")
