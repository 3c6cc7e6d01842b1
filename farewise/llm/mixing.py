"""Mixing documents to target weights by soft domain membership, with DataFrame functions only.

The words of all labelled documents show which letter groups tell the domains
apart, and how many tokens a domain's texts have for each byte.  A classifier on
these letter groups, built from the same documents, gives every document a
probability for each domain.  Each document then gets a nonnegative rate (how often it is
repeated), such that the expected tokens of every domain match its target.  The
rates come from projected gradient steps on the squared error: a step needs one
sum for each domain over all documents, and nothing else leaves the executors.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.llm.piece_counts import byte_symbols
from farewise.llm.words import grown, work_table

#: Letter groups learned for each domain.
MARKERS = 4
#: Levels of a marker's frequency: doublings of its occurrences in a thousand bytes.
LEVELS = 9
#: Words cut into pieces together, so that the long pattern of a vocabulary is looked up once for all of them.
TOGETHER = 1000
#: Target weights of the registered mix.
WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def size(text: str = "text") -> Column:
    """Bytes of a text; 0 for a NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def levels(markers: tuple[str, ...], text: str = "text") -> Column:
    """For each marker, the level of its frequency in the whole text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = [(F.octet_length(whole) - F.octet_length(F.replace(whole, F.lit(m), F.lit("")))) / len(m.encode()) for m in markers]
    return F.array(*[F.least(F.lit(LEVELS - 1), F.log2(1 + 1000 * n / F.greatest(F.octet_length(whole), F.lit(1))).cast("int")) for n in found]).cast("array<int>")


def word_counts(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(domain, word, n)``: how often each word stands in the labelled texts of each domain."""
    # Only the short rows of labels are held in memory, a part at a time; texts need no sorting.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(labelled.hint("shuffle_hash"), "doc_id")
    words = texts.select("domain", F.explode(F.split("text", r"[ \t-\r]+")).alias("word")).where("word <> ''")
    return work_table(words.groupBy("domain", "word").agg(F.count("*").alias("n")))


def learned_markers(words: DataFrame, domains: tuple[str, ...]) -> tuple[str, ...]:
    """The groups of two to four letters that are much more frequent in one domain than in any other."""
    spaced = words.select("domain", "n", F.concat(F.lit(" "), "word", F.lit(" ")).alias("w"))
    starts = spaced.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("w") - 1)))
    # Shorter groups are counted as the beginnings of the longest.
    longest = starts.groupBy(F.expr("substring(w, at, 4)").alias("g")).agg(*[F.sum(F.when(F.col("domain") == d, F.col("n")).otherwise(0)).alias(f"n{i}") for i, d in enumerate(domains)])
    groups = longest.withColumn("size", F.explode(F.sequence(F.lit(2), F.length("g"))))
    counts = work_table(groups.groupBy(F.expr("substring(g, 1, size)").alias("marker")).agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(domains))]))
    totals = counts.agg(*[F.greatest(F.sum(f"n{i}"), F.lit(1)) for i in range(len(domains))]).first()
    shares = [F.col(f"n{i}") / (t or 1) for i, t in enumerate(totals)]
    found: set[str] = set()
    for i, share in enumerate(shares):
        others = F.greatest(F.lit(0.0), F.lit(0.0), *(shares[:i] + shares[i + 1 :]))
        best = counts.withColumn("lead", F.try_divide(share - others, F.sqrt(share))).where("lead > 0").orderBy(F.desc("lead"), "marker").limit(MARKERS)
        found |= {r["marker"] for r in best.select("marker").collect()}
    return tuple(sorted(found))


def longest_piece(pieces: list[str]) -> str:
    """A regular expression for the longest of ``pieces`` at a place, or else one character of a line.

    Pieces with the same beginning share it, so that a match reads each character about once.
    """
    tree: dict = {}
    for piece in pieces:
        node = tree
        for c in piece:
            node = node.setdefault(c, {})
        node[""] = {}

    def written(node: dict) -> str:
        ways = [re.escape(c) + written(after) for c, after in node.items() if c]
        if not ways:
            return ""
        return f"(?:{'|'.join(ways)})" + ("?" if "" in node else "")

    return "|".join(re.escape(c) + written(after) for c, after in tree.items() if c) + "|."


def token_rates(words: DataFrame, domains: tuple[str, ...], vocabulary: str | None) -> tuple[float, ...]:
    """Tokens for each byte of a domain's texts: words cut greedily into the longest pieces of a byte-level vocabulary file.

    Without ``vocabulary`` a word is one token.  A domain without labelled texts has the rate of all.
    """
    sizes = words.groupBy("domain").agg(F.sum("n").alias("tokens"), F.sum(F.expr("n * (octet_length(word) + 1)")).alias("bytes"), F.count("*").alias("words")).collect()
    tokens = {r["domain"]: r["tokens"] for r in sizes}
    if vocabulary is not None and sizes:
        known = F.from_json(F.get_json_object("value", "$.model.vocab"), "map<string,int>")
        # A vocabulary does not grow with the texts.  Its first merged pieces are the most frequent, so they are tried first.
        pieces = words.sparkSession.read.text(vocabulary, wholetext=True).select(F.explode(known).alias("piece", "id")).orderBy(F.length("piece") == 1, "id").select("piece").toArrow()["piece"].to_pylist()
        # The expression is hundreds of kilobytes long: as a row it stays out of query plans, which Spark copies and prints many times.
        longest = words.sparkSession.createDataFrame(pa.table({"longest": [longest_piece(pieces)]}))
        symbols = {chr(b): c for c, b in byte_symbols().items() if chr(b) != c}
        as_bytes = F.decode(F.encode(F.concat(F.lit(" "), "word"), "UTF-8"), "ISO-8859-1")
        lines = words.select("domain", F.struct(F.translate(as_bytes, "".join(symbols), "".join(symbols.values())).alias("w"), "n").alias("line"), F.pmod(F.xxhash64("word"), F.lit(sum(r["words"] for r in sizes) // TOGETHER + 1)).alias("part"))
        together = lines.groupBy("domain", "part").agg(F.collect_list("line").alias("lines")).crossJoin(F.broadcast(longest))
        cut = together.withColumn("cut", F.regexp_replace(F.array_join("lines.w", "\n"), F.col("longest"), F.lit("-")))
        counted = cut.select("domain", F.expr(r"aggregate(zip_with(split(cut, '\n'), lines, (c, l) -> length(c) * l.n), 0L, (s, x) -> s + x)").alias("tokens"))
        tokens = {r["domain"]: r["tokens"] for r in counted.groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect()}
    every = sum(tokens.values()) / max(1, sum(r["bytes"] for r in sizes)) or 1.0
    return tuple({r["domain"]: tokens[r["domain"]] / r["bytes"] for r in sizes}.get(d, every) for d in domains)


def _numbers(values) -> str:
    return "array(" + ", ".join(f"{v!r}D" for v in values) + ")"


@dataclass(frozen=True)
class Mix:
    """Fitted columns: ``posterior`` (one probability for each domain) and ``rate`` over the levels of ``markers``."""

    domains: tuple[str, ...]
    markers: tuple[str, ...]
    posterior: Column
    steps: tuple[tuple[float, ...], ...]
    totals: tuple[float, ...]
    targets: tuple[float, ...]

    def rate(self, posterior: str = "posterior") -> Column:
        """The rate after all steps; each step moves it by the domains' errors and cuts it at 0."""
        if not self.steps:
            return F.lit(1.0)
        history = "array(" + ", ".join(_numbers(s) for s in self.steps) + ")"
        return F.expr(f"aggregate({history}, 1D, (r, e) -> greatest(0D, r - aggregate(zip_with({posterior}, e, (p, x) -> p * x), 0D, (s, x) -> s + x)))")


def classifier(examples: DataFrame, domains: tuple[str, ...], markers: tuple[str, ...]) -> Column:
    """Posterior probabilities of the domains given ``levels``, from ``examples(levels, domain)``.

    A naive Bayes table: one count for each marker, level and domain, smoothed by
    one.  Domains without examples get the smoothed counts alone.
    """
    counts = {
        (r["pos"], r["level"], r["domain"]): r["n"]
        for r in examples.where(F.col("domain").isin(*domains)).select("domain", F.posexplode("levels").alias("pos", "level")).groupBy("domain", "pos", "level").agg(F.count("*").alias("n")).collect()
    }
    seen = {d: sum(n for (pos, _, x), n in counts.items() if pos == 0 and x == d) for d in domains}
    every = sum(seen.values())
    scores = []
    for d in domains:
        tables = [_numbers((counts.get((pos, level, d), 0) + 1) / (seen[d] + LEVELS) for level in range(LEVELS)) for pos in range(len(markers))]
        scores.append(" + ".join([f"ln({(seen[d] + 1) / (every + len(domains))!r}D)", *(f"ln({table}[levels[{pos}]])" for pos, table in enumerate(tables))]))
    scores = f"array({', '.join(scores)})"
    weights = f"transform(array({scores}), s -> transform(s, x -> exp(x - array_max(s))))[0]"
    return F.expr(f"transform(array({weights}), w -> transform(w, x -> x / aggregate(w, 0D, (a, b) -> a + b)))[0]")


def fit(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], total: float | None = None, steps: int = 25, vocabulary: str | None = None) -> tuple[Mix, DataFrame]:
    """Fit the rates of ``docs`` to ``weights``; also returns ``doc_id, n_tokens, levels, posterior`` of each document.

    ``labelled(doc_id, domain)`` names the domain of some documents.  Tokens are
    those of ``vocabulary``, a byte-level vocabulary file, or else words.  A NULL or
    empty text has none; repeated rows each count.  ``total`` is
    the number of tokens wanted; by default the smallest for which no domain has
    to shrink.  A domain that no document belongs to cannot reach its target, and
    an empty table gives rates of 1.
    """
    if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError("weights must be nonnegative and not all zero")
    domains = tuple(sorted(weights))
    share = [weights[d] / sum(weights.values()) for d in domains]
    labelled = work_table(labelled.where(F.col("domain").isin(*domains)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("domain").alias("domain")))
    words = word_counts(docs, labelled)
    markers, token_rate = learned_markers(words, domains), token_rates(words, domains, vocabulary)
    members = work_table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), size().alias("size"), levels(markers).alias("levels")))
    posterior = classifier(members.join(grown(labelled), "doc_id"), domains, markers)
    tokens = F.expr(f"cast(round(size * aggregate(zip_with(posterior, {_numbers(token_rate)}, (p, x) -> p * x), 0D, (s, x) -> s + x)) as long)")
    members = work_table(members.withColumn("posterior", posterior).withColumn("n_tokens", tokens).drop("size"))

    def totals(rate: Column) -> list[float]:
        row = members.withColumn("rate", rate).agg(*[F.sum(F.expr(f"rate * n_tokens * posterior[{i}]")) for i in range(len(domains))]).first()
        return [x or 0.0 for x in row]

    now = totals(F.lit(1.0))
    if total is None:
        total = max([a / s for a, s in zip(now, share) if s > 0], default=0.0)
    targets = tuple(total * s for s in share)
    mix = Mix(domains, markers, posterior, (), tuple(now), targets)
    sums, history = now, []
    for _ in range(steps if sum(now) else 0):
        # Steps are scaled by the domains' sizes, so that small domains converge as fast as large ones.
        history.append(tuple((s - t) / a if a > 0 else 0.0 for s, t, a in zip(sums, targets, now)))
        mix = Mix(domains, markers, posterior, tuple(history), tuple(sums), targets)
        sums = totals(mix.rate())
        if max(abs(s - t) for s, t in zip(sums, targets)) <= 0.001 * total:
            break
    return Mix(domains, markers, posterior, tuple(history), tuple(sums), targets), members


def copies(rate: str = "rate", key: str = "doc_id") -> Column:
    """A whole number of copies whose mean is the rate: the part after the point is decided by a hash of the key."""
    return F.expr(f"cast(floor({rate} + pmod(xxhash64({key}), 1000003) / 1000003D) as int)")


def mixed_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], vocabulary: str | None = None) -> DataFrame:
    """``docs`` with each row repeated as its rate says; all columns stay as they are."""
    mix, _ = fit(docs, labelled, weights, vocabulary=vocabulary)
    own = docs.withColumn("__levels", levels(mix.markers))
    posterior = own.withColumn("__row", F.struct(*[F.col(f"`{c}`") for c in docs.columns])).select("__row", F.col("__levels").alias("levels")).withColumn("posterior", mix.posterior)
    rated = posterior.withColumn("rate", mix.rate()).withColumn("times", copies(key="__row.doc_id")).where("times > 0")
    return rated.select("__row", F.explode(F.sequence(F.lit(1), "times"))).select("__row.*")


def document_rates(spark, location: str) -> DataFrame:
    """The rate of every document of the ``documents`` table for the registered target weights."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    labelled = spark.read.parquet(f"{location}/labels.parquet").select("doc_id").join(docs.select("doc_id", F.col("lang").alias("domain")), "doc_id")
    mix, members = fit(docs, labelled, WEIGHTS, vocabulary=os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return members.select("doc_id", "n_tokens", *[F.col("posterior")[i].alias(f"p_{d}") for i, d in enumerate(mix.domains)], mix.rate().alias("rate")).withColumn("copies", copies())
