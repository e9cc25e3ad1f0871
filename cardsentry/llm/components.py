"""Connected components of a link table, as Spark jobs.

The large-star and small-star steps of Kiveris et al. (2014): every node links
its larger neighbours, then its smaller ones, to the smallest node it knows.
After a few alternations each component is a star around its smallest node.
Minima are pre-aggregated before the shuffle and brought back by a join, so a
node with very many links is not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.session import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links (a > b) after one step."""
    ends = links if not larger else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = ends.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b) but the smallest ones.

    Null ends and links of a node to itself are left out.
    """
    state = lambda table: table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = state(links)
    while before[0]:
        links = cut_lineage(_star(_star(links, larger=True), larger=False))
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
