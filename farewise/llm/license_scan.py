"""License detection with ordered signature rules, by DataFrame functions only.

Texts are reduced to lower-cased words.  A rule is a pattern over these words with a keyword;
only texts that hold the keyword are searched for the pattern.  Detections that lie inside a
longer one give way to it, as "gpl" does inside "gpl 3 or later"; where two overlap in part, the
one of the stronger group of rules stays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewise.llm import license_rules
from farewise.llm.words import work_table

#: Everything that is not part of a word.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: How sure a detection is, by group of rules.
CONFIDENCE = (1.0, 0.9, 0.6)


@dataclass(frozen=True)
class Rule:
    """``pattern`` over lower-cased words with single blanks; every match contains ``keyword``.  A fixed rule never gives way."""

    label: str
    keyword: str
    pattern: str
    group: int = 0
    fixed: bool = False


#: Phrases that always count.
PHRASES = (
    Rule("mit", "license", "under the mit license", fixed=True),
    Rule("apache-2", "apache", "apache license version 2", fixed=True),
    Rule("cc-by-nc", "nc", "cc by nc", fixed=True),
)


def signature_rules() -> tuple[Rule, ...]:
    """The signature rules in order of precedence."""
    found = []
    for group, text in enumerate((license_rules.NOTICES, license_rules.NAMES, license_rules.FAMILIES)):
        for line in text.strip().splitlines():
            label, keyword, pattern = line.split(" ", 2)
            pattern = pattern.replace("{v}", "(?:v ?|version )?").replace("{the}", "(?:the )?")
            found.append(Rule(label, keyword, pattern, group))
    return tuple(found)


def normalised(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``row, doc_id, n_words, keywords, words`` of every document; ``words`` only where a rule may match."""
    spaced = F.translate(F.regexp_replace(F.coalesce("text", F.lit("")), GAPS, " "), UPPER, LOWER)
    known = F.array(*[F.lit(k) for k in sorted({r.keyword for r in rules})])
    words = documents.select("doc_id", F.trim(spaced).alias("words")).withColumn("list", F.when(F.col("words") != "", F.split("words", " ")))
    return words.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.size("list"), F.lit(0)).cast("long").alias("n_words"),
        F.array_intersect("list", known).alias("keywords"), "words",
    ).withColumn("words", F.when(F.size("keywords") > 0, F.col("words")))


def detections(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Every place where a rule matches, as ``row, label, grade, fixed, place, first, last``: words from 0, ``last`` exclusive.

    ``texts`` comes from :func:`normalised`.  Only word counts leave the task that searches a text.
    """
    table = [(place, r.label, r.keyword, f"(?<= )(?:{r.pattern})(?= )", r.group, r.fixed) for place, r in enumerate(rules)]
    ruled = texts.sparkSession.createDataFrame(table, "place int, label string, keyword string, pattern string, grade int, fixed boolean")
    tried = texts.select("row", F.explode("keywords").alias("keyword"), F.concat(F.lit(" "), "words", F.lit(" ")).alias("words")).join(F.broadcast(ruled), "keyword")
    count = "transform({}, part -> size(filter(split(part, ' '), word -> word <> '')))"
    matches = tried.where("words rlike pattern").selectExpr(
        "row", "place", "label", "grade", "fixed",
        f"{count.format('split(words, pattern, -1)')} as gaps", f"{count.format('regexp_extract_all(words, pattern, 0)')} as sizes",
    )
    each = matches.selectExpr("row", "place", "label", "grade", "fixed", "posexplode(zip_with(slice(gaps, 1, size(sizes)), sizes, (g, s) -> named_struct('gap', g, 'size', s))) as (nth, part)")
    before = "over (partition by row, place order by nth rows between unbounded preceding and current row)"
    return each.repartition("row").selectExpr(
        "row", "label", "grade", "fixed", "place",
        f"sum(part.gap + part.size) {before} - part.size as first", f"sum(part.gap + part.size) {before} as last",
    )


def standing(found: DataFrame) -> DataFrame:
    """The detections that no other one suppresses."""
    # The same order forwards and backwards: running sums stay linear in the detections of a text.
    earlier, later = (
        f"over (partition by row order by {order} rows between unbounded preceding and 1 preceding)"
        for order in ("first, last desc, place", "first desc, last, place desc")
    )
    overlapped = " or ".join(
        f"(grade > {g} and (coalesce(max(if(grade = {g} and not fixed, last, null)) {earlier} > first, false) or coalesce(min(if(grade = {g} and not fixed, first, null)) {later} < last, false)))"
        for g in range(len(CONFIDENCE) - 1)
    )
    judged = found.selectExpr("*", f"coalesce(max(last) {earlier} >= last, false) as inside", f"({overlapped}) as overlapped")
    return judged.where("fixed or not (inside or overlapped)").drop("inside", "overlapped")


def scan(documents: DataFrame, phrases: tuple[Rule, ...] = PHRASES, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """The licenses that every document names, from ``doc_id, text``.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``, one
    row for each row of ``documents``.  ``n_base`` counts the places of ``phrases``;
    ``first_word`` and ``last_word`` are where the first and the last of them start, in words
    from 0, or NULL.  ``base_labels`` has their labels and ``labels`` also those of ``rules``, both
    distinct, sorted and joined by commas.  ``score`` is how sure the surest detection is, 0 without one.

    A NULL or empty text has no words and no labels.  Rows are treated one by one, also if their
    id is NULL or repeated.  Texts are searched whole.
    """
    rules = tuple(phrases) + (signature_rules() if rules is None else tuple(rules))
    texts = work_table(normalised(documents, rules))
    sure = F.element_at(F.array(*[F.lit(c) for c in CONFIDENCE]), F.col("grade") + 1)
    own = standing(detections(texts, rules)).groupBy("row").agg(
        F.count_if("fixed").alias("n_base"),
        F.min(F.when(F.col("fixed"), F.col("first"))).alias("first_word"),
        F.max(F.when(F.col("fixed"), F.col("first"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("fixed"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max(sure).alias("score"),
    )
    found = texts.select("row", "doc_id", "n_words").join(own, "row", "left")
    return found.drop("row").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_licenses(spark, location: str) -> DataFrame:
    """The licenses named in every text of the ``documents`` table."""
    return scan(spark.read.parquet(f"{location}/documents.parquet"))
