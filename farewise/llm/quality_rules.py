"""Quality rules whose cutoffs are chosen under a guaranteed limit on false rejections.

A rule rejects a document when one of its measures passes a cutoff.  Cutoffs
come from labelled documents: they are chosen to catch the bad ones and to lose
as few good ones as possible.  A set of cutoffs is admitted only if, in every
stratum, an exact binomial upper bound on the share of good documents that the
whole set rejects stays under the limit.  The confidence is divided among all
sets and strata that could be tried (Bonferroni).
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.llm.words import text_slices, work_table

#: Measures that a rule can cut, each as a share in thousandths.  High values are suspect.
MEASURES = {
    "symbol_rate": "1000 * n_symbols / n_words",
    "bar_rate": "1000 * n_bars / n_words",
    "repeat_rate": "1000 * n_repeat_words / n_words",
    "dup_line_rate": "1000 * n_dup_lines / n_lines",
    "capital_rate": "1000 * n_capitals / word_chars",
    "shout_rate": "1000 * n_shouts / n_words",
}

#: Cutoffs tried for each measure, in thousandths.
CUTOFFS = (20, 50, 100, 200, 300, 500, 700, 900)

#: Strata that are bounded on their own; smaller ones are bounded together.
STRATA = 200

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_bars", "n_capitals", "n_shouts")


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.flatnonzero(np.fromiter((often[w] > 1 for w in windows), dtype=bool, count=len(windows)))
    np.add.at(covered, at, 1)
    np.add.at(covered, np.minimum(at + 3, len(words)), -1)
    return int((np.cumsum(covered) > 0).sum())


def _measured(batches):
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS)])
    for part in text_slices(batches):
        text = part.column("text")
        symbols = pc.count_substring_regex(text, r"[#*$%&|<>]")
        bars = pc.count_substring(text, "|")
        capitals = pc.count_substring_regex(text, r"[A-Z]")
        shouts = pc.count_substring(text, "!!")
        # Bytes split at ASCII white space only; continuation bytes are not characters.
        spaces = pc.count_substring_regex(text, r"[ \t\n\x0b\f\r]")
        chars = pc.subtract(pc.utf8_length(text), spaces)
        n_words, n_lines, dup_lines, repeats = [], [], [], []
        for value in text.to_pylist():
            raw = value.encode()
            words = raw.split()
            lines = [x for x in raw.split(b"\n") if x.strip()]
            n_words.append(len(words))
            n_lines.append(len(lines))
            dup_lines.append(len(lines) - len(set(lines)))
            repeats.append(_repeated(words))
        columns = [n_words, chars, symbols, n_lines, dup_lines, repeats, bars, capitals, shouts]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pc.cast(c, pa.int64()) if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns)], schema=schema)


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every whole text: ``doc_id`` and the columns that ``MEASURES`` are made of.

    A NULL text counts as empty; all its counts are 0.
    """
    fields = ", ".join(f"{c} long" for c in _COUNTS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_measured, f"doc_id long, {fields}")


def upper_bound(errors: int, trials: int, risk: float) -> float:
    """Exact binomial upper bound: the rate at which ``errors`` or fewer in ``trials`` has probability ``risk``."""
    if errors >= trials:
        return 1.0
    lo, hi = errors / trials, 1.0
    logs = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) for k in range(errors + 1)]
    for _ in range(50):
        p = (lo + hi) / 2
        if p in (0.0, 1.0):
            break
        terms = [c + k * math.log(p) + (trials - k) * math.log1p(-p) for k, c in enumerate(logs)]
        most = max(terms)
        log_sum = most + math.log(sum(math.exp(t - most) for t in terms))
        lo, hi = (p, hi) if log_sum > math.log(risk) else (lo, p)
    return hi


def _groups(rows: list[dict], enough: float) -> list[dict]:
    """Strata whose counts are bounded on their own; those with fewer than ``enough`` good documents are added up."""
    groups = [r for r in rows if r["n"] >= enough]
    small = [r for r in rows if r["n"] < enough]
    if small:
        groups.append({k: sum(r[k] for r in small) for k in small[0]})
    groups = [g for g in groups if g["n"]]
    if len(groups) > 1 and groups[-1]["n"] < enough:
        last = groups.pop()
        groups[-1] = {k: v + last[k] for k, v in groups[-1].items()}
    return groups


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, limit: float = 0.05, risk: float = 0.05) -> dict[str, int]:
    """Cutoffs that together catch the labelled bad documents for the fewest good ones.

    ``measured`` holds the counts and the column ``stratum``; ``labels`` holds
    ``doc_id`` and ``quality`` (1: good, 0: bad).  Every labelled document counts.
    Step by step, the cutoff that loses the fewest good documents for each further
    bad one is added, as long as all chosen cutoffs together stay under ``limit``
    in every stratum.  Of cutoffs that part the labels alike, the middle one is
    taken.  A measure that catches no further bad document has no entry.  Without
    any bad label, each measure has its highest cutoff, if it is admitted.

    Strata too small to bound the rate under ``limit`` even without a single
    false rejection are pooled into one, as are those after the ``STRATA`` largest.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("good"))
    levels = [F.expr(f"size(filter(array{CUTOFFS}, c -> coalesce({what} >= c, false)))").alias(name) for name, what in MEASURES.items()]
    marked = measured.join(known, "doc_id").where("n_words > 0")
    kinds = work_table(marked.groupBy(F.col(stratum).alias("stratum"), "good", *levels).agg(F.count("*").alias("n")))

    def outcomes(options: list[dict[str, int]]) -> tuple[list[dict], dict]:
        """For each set of cutoffs, the good (``g``) and bad (``b``) documents it rejects: by stratum, and in all."""
        sums = [F.expr("sum(n * good)").alias("n")]
        for i, cutoffs in enumerate(options):
            hit = " or ".join(f"{name} > {CUTOFFS.index(cut)}" for name, cut in cutoffs.items()) or "false"
            sums += [F.expr(f"sum(if({hit}, n * good, 0))").alias(f"g{i}"), F.expr(f"sum(if({hit}, n * (1 - good), 0))").alias(f"b{i}")]
        every = {k: v or 0 for k, v in kinds.agg(*sums).first().asDict().items()}
        largest = kinds.groupBy("stratum").agg(*sums).orderBy(F.desc("n"), "stratum").drop("stratum").limit(STRATA)
        rows = [r.asDict() for r in largest.collect()]
        return [*rows, {k: v - sum(r[k] for r in rows) for k, v in every.items()}], every

    def share(n_rules: int, n_strata: int) -> float:
        """The risk of one set of cutoffs in one stratum: sets of each size have equal parts of the whole."""
        return risk / (n_strata * len(MEASURES) * math.comb(len(MEASURES), n_rules) * len(CUTOFFS) ** n_rules)

    only_good = labels.where("quality = 0").isEmpty()
    chosen: dict[str, int] = {}
    caught = lost = 0
    while True:
        tried = CUTOFFS[-1:] if only_good else CUTOFFS
        moves = [(name, cut) for name in MEASURES for cut in tried if cut < chosen.get(name, CUTOFFS[-1] + 1)]
        if not moves:
            break
        rows, every = outcomes([chosen | {name: cut} for name, cut in moves])
        enough = math.log(1 / share(1, len(rows))) / -math.log1p(-limit)
        groups = _groups(rows, enough)
        if sum(g["n"] for g in groups) < enough:
            break

        def admitted(i: int) -> bool:
            part = share(len(chosen | dict([moves[i]])), len(rows))
            return all(g[f"g{i}"] <= limit * g["n"] for g in groups) and all(upper_bound(g[f"g{i}"], g["n"], part) <= limit for g in groups)

        gains = [every[f"b{i}"] - caught for i in range(len(moves))]
        costs = [every[f"g{i}"] - lost for i in range(len(moves))]
        useful = [i for i in range(len(moves)) if gains[i] > 0 or only_good]
        best = next((i for i in sorted(useful, key=lambda i: (costs[i] / max(gains[i], 1), -gains[i])) if admitted(i)), None)
        if best is None:
            break
        alike = [i for i in useful if moves[i][0] == moves[best][0] and (gains[i], costs[i]) == (gains[best], costs[best])]
        best = alike[len(alike) // 2]
        chosen = chosen | dict([moves[best]])
        caught, lost = every[f"b{best}"], every[f"g{best}"]
    while len(chosen) > 1 and not only_good:  # later cutoffs can make an earlier one needless
        fewer = [{k: v for k, v in chosen.items() if k != name} for name in chosen]
        every = outcomes(fewer)[1]
        needless = [i for i in range(len(fewer)) if every[f"b{i}"] == caught]
        if not needless:
            break
        chosen = fewer[max(needless, key=lambda i: -every[f"g{i}"])]
    return chosen


def rejected(cutoffs: dict[str, int]) -> Column:
    """Whether a measured document passes a cutoff.  A document without words passes none."""
    found = F.lit(False)
    for name, cut in cutoffs.items():
        found = found | F.expr(f"n_words > 0 and coalesce({MEASURES[name]} >= {cut}, false)")
    return found


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.05, risk: float = 0.05, least_words: int = 50) -> DataFrame:
    """Measure every document and decide whether it is kept.

    ``base_failed`` marks documents with fewer than ``least_words`` words or with
    more than half of their words in repeated three-word windows.  ``kept`` is
    false for those and for documents that a chosen cutoff rejects.  Cutoffs are
    chosen, and their false rejections bounded, on what the base rules keep.  Returns
    one row for each row of ``docs``; an empty table gives no rows.  Without
    enough labels no cutoff is admitted and only the base rules decide.
    """
    measured = work_table(measure(docs))
    strata = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(stratum).alias("stratum")).dropDuplicates(["doc_id"])
    failed = F.expr(f"n_words < {least_words} or 100 * n_repeat_words > 50 * n_words")
    cutoffs = choose_cutoffs(measured.where(~failed).join(strata, "doc_id"), labels, "stratum", limit, risk)
    return measured.withColumn("base_failed", failed).withColumn("rule_failed", rejected(cutoffs)).withColumn("kept", ~(F.col("base_failed") | F.col("rule_failed")))


def document_quality(spark, location: str) -> DataFrame:
    """The quality verdict of every document of the ``documents`` table."""
    return judge(spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/labels.parquet"))
