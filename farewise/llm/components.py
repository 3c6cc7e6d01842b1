"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewise.llm.words import grown, work_table


def components(links: DataFrame) -> DataFrame:
    """The component of every id in ``links(a, b)``: rows ``(id, component_id)``, its smallest id.

    Alternates two steps until nothing changes: every id links its larger
    neighbours, then its smaller ones, to the smallest id around it.  Chains
    shorten by half each time, so the number of steps grows with the logarithm
    of the longest chain.  A hub with very many links is aggregated before it is
    shuffled.  Ids without links have no row; an empty table gives no rows.
    """
    edges = work_table(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == before or not found[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )
        before = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(grown(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(grown(least), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = work_table(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
