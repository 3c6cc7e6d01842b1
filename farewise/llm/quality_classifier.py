"""Document quality scores: random-indexing word vectors and a small neural network.

Each word has a fixed sparse random vector, made from a hash of the whole word.
What surrounds a word is the sum of the random vectors of the words around it,
over all documents.  A word's vector is both together, and a document is the mean
of its words' vectors.  The forms of words (their runs of letters, capitals, digits
and signs) are treated as words of a second text and pooled in the same way, so
that words never seen in a labelled document still tell something.  A two-layer
network, trained on labelled documents, turns the two means into a probability,
calibrated by a temperature on labelled documents it was not trained on.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.llm.words import Words, mixed, split_words, text_slices, work_table

#: Surroundings are summed in a table of ROWS rows, its size whatever the corpus.  Words of one row share
#: their surroundings, not their own random vectors; the commonest word of a row decides most of it.
ROWS, DIMS, SPARSE = 1 << 16, 32, 2
#: Rows that travel together while the tasks' tables are added up.
BLOCK = 1 << 12
#: Numbers that describe a document: the mean of its words, and that of their forms.
INPUTS = 2 * DIMS
#: Most labelled documents that the network is fitted on, taken by a hash of their id.
TRAINING_ROWS = 20_000

#: What makes a word's form, in this order: runs of capitals, small letters and digits become a character or two.
RUNS = ((r"\p{Lu}", "A"), ("AA+", "AA"), (r"\p{Ll}+", "a"), ("[0-9]+", "0"))


def _forms(vocabulary: pa.Array) -> pa.Array:
    """What each word looks like; words of up to three letters stay, in lower case."""
    looks = vocabulary
    for run, sign in RUNS:
        looks = pc.replace_substring_regex(looks, run, sign)
    short = pc.and_(pc.less_equal(pc.utf8_length(vocabulary), 3), pc.utf8_is_alpha(vocabulary))
    return pc.if_else(short, pc.utf8_lower(vocabulary), looks)


def _hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the vocabulary, and one for each form; a last form stands for a word that repeats the one before."""
    forms = _forms(words.vocabulary).dictionary_encode()
    names = np.array([f"form {f}" for f in forms.dictionary.to_pylist()] + ["form again"], dtype=object)
    each = pd.util.hash_array(names, categorize=False)
    return words.hashes(), each[np.append(forms.indices.to_numpy(), len(names) - 1)]


def _form_codes(words: Words) -> np.ndarray:
    again = np.concatenate([[False], words.codes[1:] == words.codes[:-1]])
    again[words.starts[:-1][words.counts() > 0]] = False
    return np.where(again, len(words.vocabulary), words.codes)


def _random_parts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, the places and signs of the parts of its random vector that are not 0."""
    bits = mixed(hashes[:, None] + np.arange(1, SPARSE + 1, dtype=np.uint64))
    return (bits % np.uint64(DIMS)).astype(np.int64), np.where(bits >> np.uint64(63), 1.0, -1.0)


def _surroundings(window: int):
    def run(batches):
        total = np.zeros(ROWS * DIMS)
        for part in text_slices(batches):
            words = split_words(part.column("text"))
            if not len(words.codes):
                continue
            doc = np.repeat(np.arange(part.num_rows), words.counts())
            for hashes, codes in zip(_hashes(words), (words.codes, _form_codes(words))):
                place, sign = _random_parts(hashes)
                start = (hashes % np.uint64(ROWS)).astype(np.int64) * DIMS
                for step in range(1, window + 1):
                    near = doc[step:] == doc[:-step]
                    one, two = codes[step:][near], codes[:-step][near]
                    for a, b in ((one, two), (two, one)):
                        for j in range(SPARSE):
                            np.add.at(total, start[a] + place[b, j], sign[b, j])
        yield from _packed(dict(enumerate(total.astype(np.int64).reshape(-1, BLOCK * DIMS))))

    return run


def _packed(blocks: dict[int, np.ndarray]):
    """Blocks that hold anything, each as compressed numbers."""
    used = {i: zlib.compress(x.tobytes(), 1) for i, x in blocks.items() if x.any()}
    yield pa.RecordBatch.from_arrays([pa.array(list(used), pa.int32()), pa.array(list(used.values()), pa.binary())], ["block", "sums"])


def _added(batches):
    """The sum of each block, with one block of each number in memory."""
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums")):
            blocks[block] = blocks.get(block, 0) + np.frombuffer(zlib.decompress(sums.as_py()), dtype=np.int64)
    yield from _packed(blocks)


def surroundings(docs: DataFrame, window: int = 2) -> np.ndarray:
    """The surroundings of all words and forms, from every whole text, each row of length 1 (or 0 if never seen)."""
    parts = docs.select("text").mapInArrow(_surroundings(window), "block int, sums binary")
    table = np.zeros((ROWS // BLOCK, BLOCK * DIMS))
    for row in parts.repartition(ROWS // BLOCK, "block").mapInArrow(_added, "block int, sums binary").collect():
        table[row["block"]] = np.frombuffer(zlib.decompress(row["sums"]), dtype=np.int64)
    return _unit(table.reshape(ROWS, DIMS)).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)


def _vectors(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The vectors of words or forms: their own random vector and their surroundings, equally long."""
    place, sign = _random_parts(hashes)
    own = np.zeros((len(hashes), DIMS), dtype=np.float32)
    for j in range(SPARSE):
        own[np.arange(len(hashes)), place[:, j]] += sign[:, j]
    return _unit(own) + table[(hashes % np.uint64(ROWS)).astype(np.int64)]


def _means(vectors: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The mean vector of each document, whose ``counts`` codes follow each other; 0 for one without words."""
    sums = np.zeros((len(counts), DIMS), dtype=np.float32)
    if len(codes):
        pairs, times = np.unique(np.repeat(np.arange(len(counts)), counts) * len(vectors) + codes, return_counts=True)
        owner = pairs // len(vectors)
        begin = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        sums[owner[begin]] = np.add.reduceat(vectors[pairs % len(vectors)] * times[:, None].astype(np.float32), begin, axis=0)
    return sums / np.maximum(counts, 1)[:, None].astype(np.float32)


def _pooled(table: np.ndarray):
    def run(batches):
        for part in text_slices(batches):
            words = split_words(part.column("text"))
            each = zip(_hashes(words), (words.codes, _form_codes(words) if len(words.codes) else words.codes))
            mean = np.hstack([_means(_vectors(table, hashes), codes, words.counts()) for hashes, codes in each])
            ends = np.arange(part.num_rows + 1, dtype=np.int32) * INPUTS
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, mean.ravel().astype(np.float32))], ["doc_id", "vector"])

    return run


class Network:
    """Two layers of weights on standardised inputs, with a temperature for its probabilities."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 1500, decay: float = 1e-4):
        rng = np.random.default_rng(7)
        held = np.arange(len(x)) % 5 == 0
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.temperature = 1.0
        self.parts = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        inputs, target = (x[~held] - self.mean) / self.spread, y[~held]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parts]
        for step in range(1, steps + 1):
            w1, b1, w2, b2 = self.parts
            layer = np.tanh(inputs @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(layer @ w2 + b2, -30, 30))) - target) / len(target)
            back = error[:, None] * w2 * (1 - layer * layer)
            slopes = [inputs.T @ back + decay * w1, back.sum(axis=0), layer.T @ error + decay * w2, error.sum(keepdims=True)]
            for i, g in enumerate(slopes):
                m, v = moments[i]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                self.parts[i] = self.parts[i] - 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        logits, truth = self.logits(x[held]), y[held]

        def loss(t: float) -> float:
            z = np.clip(logits / t, -30, 30)
            return float(np.mean(np.log1p(np.exp(z)) - truth * z))

        if len(truth):
            self.temperature = min(np.geomspace(0.5, 10, 60), key=loss)

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.parts
        return np.tanh(((x - self.mean) / self.spread) @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _scored(network: Network | None, prior: float):
    def run(batches):
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, INPUTS).astype(np.float64)
            score = network.score(x) if network else np.full(len(x), prior)
            # A text without words has nothing to judge and gets the share of good labels.
            score = np.where(np.abs(x).sum(axis=1) > 0, score, prior)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return run


def score_documents(docs: DataFrame, labels: DataFrame, label: str = "quality", may_learn: Column | None = None) -> DataFrame:
    """``(doc_id, score)``: the probability that ``label`` is 1, for every row of ``docs``.

    Only ``text`` is an input of the score; a NULL or empty text, and one without
    words, gets the share of good labels.  Repeated rows get equal scores, and an
    empty table has none.  ``may_learn`` restricts the labelled
    ids that the network is fitted on; NULL labels are ignored.  With labels of
    one kind only, every score is the share of ones (0.5 without labels).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    vectors = work_table(docs.mapInArrow(_pooled(surroundings(docs)), "doc_id long, vector array<float>"))
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("y"))
    if may_learn is not None:
        known = known.where(may_learn)
    rows = vectors.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).select("vector", "y").toPandas()
    y = rows["y"].to_numpy(dtype=np.float64)
    prior = float(y.mean()) if len(y) else 0.5
    network = Network(np.stack(rows["vector"].to_numpy()).astype(np.float64), y) if 0 < prior < 1 and len(y) >= 10 else None
    return vectors.mapInArrow(_scored(network, prior), "doc_id long, score double")


def document_scores(spark, location: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned without the fifth of ids held out for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = score_documents(spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/labels.parquet"), may_learn=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
