"""Connected components of any graph given as a table of links.

Large-star and small-star steps alternate: each hooks a node's neighbours to
the smallest id it knows, so the links contract to one star per component in
a number of rounds that grows with the logarithm of the graph's width. Every
step is an aggregation that combines before its shuffle and a join with the
aggregate's one row per node, so a node with very many links is never
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest id linked to it, itself included).

    ``links`` has two id columns; direction and order don't matter. Links with
    a null end are ignored. A node appears if any link names it.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    named = links.select(a.alias("a"), b.alias("b")).where("a is not null and b is not null")
    # A link of a node to itself only says that the node exists.
    alone = named.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges = stored(named.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), job)
    while not _stars(edges):
        edges = stored(_small_star(_large_star(edges)), job)
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hook every larger neighbour of a node to the smallest id next to the node."""
    return edges.join(_least(edges), F.col("low") == F.col("at"), "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Hook a node and all its smaller neighbours to the smallest of them."""
    hooked = edges.join(_least(edges), F.col("high") == F.col("at"))
    return (
        hooked.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        .where("high <> low")
        .distinct()
    )


def _stars(edges: DataFrame) -> bool:
    """Whether each node hangs on one id that hangs on no other."""
    inner = edges.join(edges.select(F.col("high").alias("at")), F.col("low") == F.col("at"), "left_semi").select("low")
    torn = edges.groupBy("high").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("high")
    return inner.union(torn).isEmpty()
