"""Counts of greedy word pieces in linear time, without building the pieces.

A word is cut from the left into the longest pieces of a vocabulary.  Instead of
trying ever shorter pieces, an automaton reads each byte once: a trie of the
vocabulary, where each node knows how many pieces are complete when no child
fits (``pops``) and where the rest of the word goes on (``fail``).
"""

from __future__ import annotations

import json
import os
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewise.llm.words import split_words, text_slices


def byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from U+0100 on."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class PieceCounter:
    """Counts the pieces of words over a set of pieces, given as bytes."""

    def __init__(self, pieces: list[bytes]):
        self.next: dict[int, int] = {}
        children: list[list[tuple[int, int]]] = [[]]
        whole = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                child = self.next.get(node << 8 | byte)
                if child is None:
                    child = self.next[node << 8 | byte] = len(children)
                    children[node].append((byte, child))
                    children.append([])
                    whole.append(False)
                node = child
            whole[node] = node > 0
        self.pops, self.fail = [0] * len(children), [-1] * len(children)
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for byte, child in children[node]:
                waiting.append(child)
                if whole[child]:
                    self.pops[child], self.fail[child] = 1, 0
                    continue
                n, at = self.pops[node], self.fail[node]
                while at >= 0 and (to := self.next.get(at << 8 | byte)) is None:
                    n, at = n + self.pops[at], self.fail[at]
                if at >= 0:
                    self.pops[child], self.fail[child] = n, to

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; one that the vocabulary cannot cover is a single unknown piece."""
        go, pops, fail = self.next, self.pops, self.fail
        node = n = 0
        for byte in word:
            while (to := go.get(node << 8 | byte)) is None:
                n, node = n + pops[node], fail[node]
                if node < 0:
                    return 1
            node = to
        while node > 0:
            n, node = n + pops[node], fail[node]
        return n if node == 0 else 1


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    """The automaton of a byte-level vocabulary file, made once in each Python worker."""
    symbols = byte_symbols()
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return PieceCounter([bytes(symbols[c] for c in piece) for piece in vocabulary if all(c in symbols for c in piece)])


def _counted(path: str):
    def run(batches):
        count = counter(path).count
        for part in text_slices(batches):
            words = split_words(part.column("text"))
            # A word is counted with the space before it, and once for each slice.
            each = np.fromiter((count(b" " + w.encode()) for w in words.vocabulary.to_pylist()), dtype=np.int64, count=len(words.vocabulary))
            total = np.concatenate([[0], np.cumsum(each[words.codes])]) if len(words.codes) else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words.counts()), pa.array(np.diff(total[words.starts]))], ["doc_id", "n_words", "n_pieces"])

    return run


def count_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, n_words, n_pieces)`` of every whole text; a NULL or empty text has neither.

    Words are parted at ASCII white space.  ``vocabulary`` is a byte-level
    vocabulary file; a piece at the start of a word has the space before it.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_counted(vocabulary), "doc_id long, n_words long, n_pieces long")


def document_pieces(spark, location: str) -> DataFrame:
    """Word-piece counts of the whole ``documents`` table."""
    return count_pieces(spark.read.parquet(f"{location}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
