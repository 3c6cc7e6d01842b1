"""Words, shingles and work tables shared by the text operators.

A word is a run of characters other than the six ASCII white-space
characters.  Texts arrive in Arrow batches; the functions here turn a batch
into numpy arrays, so that tasks work on whole columns and not on single rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farewise.plans.storage import shared_dir

#: Odd multipliers, one for each place of a word in its shingle.
_PLACES = np.array([pow(0x9E3779B97F4A7C15, 2 * j + 1, 1 << 64) for j in range(32)], dtype=np.uint64)


def work_table(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the files, so neither a lost executor nor a second use
    computes the rows again.  The folder has a new name for each call.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/farewise-text/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def grown(df: DataFrame) -> DataFrame:
    """``df``, to be joined by sorting: a table that grows with the corpus is never sent whole to every task."""
    return df.hint("merge")


def text_slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with column ``text`` in pieces of about ``most_bytes`` of text.

    NULL texts become empty.  A text is never cut; one longer than
    ``most_bytes`` makes a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index("text")
        text = pc.fill_null(batch.column(at), "")
        batch = batch.set_column(at, "text", text)
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """The words of a batch: document ``i`` has ``codes[starts[i]:starts[i + 1]]``, codes into ``vocabulary``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each entry of the vocabulary, equal in every task."""
        if not len(self.vocabulary):
            return np.zeros(0, dtype=np.uint64)
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts without NULLs at ASCII white space; ``lower`` first lower-cases A to Z only."""
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if empty >= 0:  # white space at either end of a text leaves an empty word
        real = codes != empty
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return Words(starts, codes, coded.dictionary)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (an invertible mix)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text, its distinct shingles of ``size`` lower-cased words as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    words = split_words(texts, lower=True)
    each = words.hashes()[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    n = len(each)
    rolled = np.zeros(max(0, n - size + 1), dtype=np.uint64)
    for j in range(size if len(rolled) else 0):
        rolled += each[j : n - size + 1 + j] * _PLACES[j]
    rolled = mixed(rolled + np.uint64(size))
    out = []
    for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if b - a >= size:
            got = np.sort(rolled[a : b - size + 1])
            out.append(got[np.concatenate([[True], got[1:] != got[:-1]])])
        elif b > a:
            out.append(mixed((each[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64)[None] + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
