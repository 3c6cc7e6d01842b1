"""Tokenized documents stored as Parquet lists, in ``doc_id`` order, for selective reads.

Each row holds a document's ids as a list column with dictionary encoding.  Rows
are range-partitioned and sorted on ``doc_id``, row groups have a set size and
pages carry an index, so a reader that wants some documents, or only the lengths,
fetches those pages and columns alone.
"""

from __future__ import annotations

import math
import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.llm.tokenizing import SLICE_BYTES, encoder
from farewise.llm.words import text_slices
from farewise.plans.storage import shared_dir

#: Columns of a token table: ``block`` is the number of the file part in ``doc_id`` order, ``offset`` counts the ids before the document in it.
TOKEN_COLUMNS = "doc_id long, block int, offset long, n_tokens int, input_ids array<int>"


def _encoded(path: str, end_id: int | None):
    def run(batches):
        block, done = TaskContext.get().partitionId(), 0
        for part in text_slices(batches, SLICE_BYTES):
            starts, ids = encoder(path).encode(part.column("text"))
            if end_id is not None:
                ids = np.insert(ids, starts[1:], end_id)
                starts = starts + np.arange(len(starts))
            n = part.num_rows
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([block] * n, pa.int32()), pa.array(done + starts[:-1]),
                pa.array(np.diff(starts).astype(np.int32)), pa.ListArray.from_arrays(starts.astype(np.int32), ids.view(np.int32)),
            ], ["doc_id", "block", "offset", "n_tokens", "input_ids"])
            done += int(starts[-1])

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, part_bytes: int = 64 << 20, row_group_bytes: int = 32 << 20) -> None:
    """Encode every whole text of ``docs(doc_id, text)`` and write the token table to ``path``.

    ``tokenizer`` is a vocabulary file of the ``tokenizers`` library that all
    executors can read; ``end_id`` closes each document.  A file part holds about
    ``part_bytes`` of text, however long its documents are.  A NULL or empty text has
    the end id only.  Rows that repeat a ``doc_id`` are all written, next to each
    other, and rows without one before all others.  An empty table gives a table without rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / part_bytes))
    in_order = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    (
        in_order.mapInArrow(_encoded(tokenizer, end_id), TOKEN_COLUMNS).write
        .option("compression", "zstd").option("parquet.enable.dictionary", "true").option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", 256 << 10).option("parquet.page.row.count.limit", 2000).parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The token table, or its documents with ``first <= doc_id <= last``: other row groups and pages are skipped."""
    found = spark.read.schema(TOKEN_COLUMNS).parquet(path)
    if first is not None:
        found = found.where(F.col("doc_id") >= first)
    return found if last is None else found.where(F.col("doc_id") <= last)


def block_starts(tokens: DataFrame) -> DataFrame:
    """``(block, base)``: the ids before each part, from the columns of lengths alone (one row for each part)."""
    totals = tokens.groupBy("block").agg(F.sum("n_tokens").cast("long").alias("total"))
    return totals.select("block", F.expr("coalesce(sum(total) over (order by block rows between unbounded preceding and 1 preceding), 0L)").alias("base"))


def checksums(batches):
    """Replaces each ``input_ids`` by the CRC-32 of its ids as little-endian 32-bit integers."""
    for batch in batches:
        ids = batch.column("input_ids")
        values = memoryview(np.ascontiguousarray(ids.flatten().to_numpy(zero_copy_only=False).astype("<i4"))).cast("B")
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))]) * 4
        crc = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield batch.set_column(batch.schema.get_field_index("input_ids"), "ids_crc32", pa.array(crc, pa.int64()))


def token_digest(spark: SparkSession, location: str) -> DataFrame:
    """Write the whole ``documents`` table as tokens, read it back and give each document's place, length and checksum."""
    path = f"{shared_dir(spark).rstrip('/')}/farewise-text/{uuid.uuid4().hex}"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(f"{location}/documents.parquet"), path, vocabulary, end_id=2)
    tokens = read_tokens(spark, path)
    found = tokens.mapInArrow(checksums, TOKEN_COLUMNS.replace("input_ids array<int>", "ids_crc32 long"))
    return found.join(block_starts(tokens), "block").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32"
    )
