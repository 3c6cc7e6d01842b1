"""URL filters learned as path templates, with DataFrame functions only.

The paths of a host form a tree.  Segments that vary (numbers, long codes, file
names) become wildcards, so pages of one kind share a template.  Labelled pages
give each template a purity: its share of good pages, smoothed towards its
parent's.  Sibling branches whose labels don't differ by more than chance are
merged.  Templates with a low purity are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.llm.words import work_table

#: Path segments that a template keeps.
DEPTH = 3


@dataclass(frozen=True)
class Rule:
    """A written rule: pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: The rules of the registered filter.
RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A to Z lower-cased) and ``path`` to rows with ``url``; both are empty without ``://``."""
    rest = F.expr("case when instr(url, '://') > 0 then substring(url, instr(url, '://') + 3) else '' end")
    ends = F.regexp_extract("rest", r"^[^/?#]*", 0)
    found = pages.withColumn("rest", F.coalesce(rest, F.lit(""))).withColumn("raw_host", ends)
    return (
        found.withColumn("host", F.translate("raw_host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        .withColumn("path", F.regexp_extract(F.expr("substring(rest, length(raw_host) + 1)"), r"^[^?#]*", 0))
        .drop("rest", "raw_host")
    )


def ruled(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The text and the verdict of the longest rule that fits ``host`` and ``path``; NULL if none does."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "block")):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def template_levels() -> list[Column]:
    """The template of ``path`` at each depth, variable segments replaced by ``*``."""
    general = F.expr(
        f"transform(slice(filter(split(path, '/'), s -> s <> ''), 1, {DEPTH}), "
        "s -> case when s rlike '[0-9]' or length(s) > 24 or s like '%.%' or s like '%\\%%' then '*' else lower(s) end)"
    )
    return [F.concat(F.lit("/"), F.array_join(F.slice(general, 1, depth), "/")) for depth in range(1, DEPTH + 1)]


def _smoothed(good: str, n: str, prior: str, weight: float) -> Column:
    return F.expr(f"(coalesce({good}, 0) + {weight}D * {prior}) / (coalesce({n}, 0) + {weight}D)")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, labels: DataFrame | None = None, least_purity: float = 0.35, weight: float = 4.0) -> DataFrame:
    """The verdict on every page: a written rule's, else that of its path template.

    ``pages`` needs ``page_id`` and ``url``.  ``labels(page_id, good)`` marks known
    pages with 1 or 0; without it, pages under a written rule are the labelled
    ones.  Returns ``page_id, host, path, rule, template, purity, verdict``, one
    row for each row of ``pages``.  A NULL or malformed url has an empty host and
    path; a page of a host without labels is allowed.  Each level of the tree is
    aggregated before it is shuffled, so a host with most of the pages is no burden.
    """
    text, verdict = ruled(rules)
    judged = with_parts(pages.select("page_id", "url")).withColumn("rule", text).withColumn("rule_verdict", verdict)
    for depth, level in enumerate(template_levels(), 1):
        judged = judged.withColumn(f"t{depth}", level)
    if labels is None:
        judged = judged.withColumn("good", F.expr("case rule_verdict when 'allow' then 1 when 'block' then 0 end"))
    else:
        judged = judged.join(labels.groupBy("page_id").agg(F.max("good").alias("good")), "page_id", "left")

    keys = ["host", *(f"t{d}" for d in range(1, DEPTH + 1))]
    leaves = work_table(judged.groupBy(*keys).agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("g")))
    # The root of all trees, then each host, then each branch: every purity leans on the one above.
    n, good = leaves.agg(F.sum("n"), F.sum("g")).first()
    purity = leaves.select(*keys, F.lit(((good or 0) + 1) / ((n or 0) + 2)).alias("p0"))
    for depth in range(1, len(keys) + 1):
        own, above = keys[:depth], keys[: depth - 1]
        sums = leaves.groupBy(*own).agg(F.sum("n").alias("bn"), F.sum("g").alias("bg"))
        if above:
            # Branches within two standard errors of their siblings' common share are one branch.
            family = sums.groupBy(*above).agg(F.sum("bn").alias("fn"), F.sum("bg").alias("fg"))
            sums = sums.join(family, above)
            alike = F.expr("coalesce(abs(bg / nullif(bn, 0) - fg / nullif(fn, 0)) <= 2 * sqrt(greatest(fg / nullif(fn, 0) * (1 - fg / nullif(fn, 0)), 0.25D / nullif(fn, 0)) / nullif(bn, 0)), true)")
            sums = sums.select(*own, F.when(alike, F.col("fn")).otherwise(F.col("bn")).alias("bn"), F.when(alike, F.col("fg")).otherwise(F.col("bg")).alias("bg"))
        purity = purity.join(sums, own).withColumn(f"p{depth}", _smoothed("bg", "bn", f"p{depth - 1}", weight))
        purity = (purity.withColumn("known", F.col("bn") > 0) if depth == 1 else purity).drop("bn", "bg")
    purity = purity.select(*keys, "known", F.col(f"p{len(keys)}").alias("purity"))
    return judged.join(purity, keys, "left").select(
        "page_id", "host", "path", "rule", F.col(f"t{DEPTH}").alias("template"), "purity",
        F.coalesce("rule_verdict", F.when(F.col("known") & (F.col("purity") < least_purity), "block").otherwise("allow")).alias("verdict"),
    )


def page_verdicts(spark, location: str) -> DataFrame:
    """The verdict on every url of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{location}/pages.parquet"))
