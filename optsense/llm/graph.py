"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optsense.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Returns ``node`` and
    ``component``, the smallest node it reaches. Links to itself and repeats don't matter; an
    empty table gives an empty result.

    Each pass links every node to the smallest neighbour of its neighbours, until all nodes of a
    component hang directly on its smallest one. Passes grow with the logarithm of the longest
    path. Minima are stored before they are joined, so that a node with very many links is split
    over tasks by adaptive execution.
    """
    edges = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = stored(
            both.groupBy("node").agg(F.min("other").alias("least"))
            .select("node", F.least("node", "least").alias("least")),
            "least-neighbour",
        )
        edges = stored(
            both.where(F.col("other") > F.col("node")).join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct(),
            "links",
        )
        lowest = stored(
            edges.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("n")),
            "lowest-link",
        )
        parents = lowest.select(F.col("high").alias("low"))
        if lowest.where("n > 1").isEmpty() and edges.join(parents, "low", "left_semi").isEmpty():
            roots = lowest.select("least").distinct()
            return lowest.select(F.col("high").alias("node"), F.col("least").alias("component")).unionByName(
                roots.select(F.col("least").alias("node"), F.col("least").alias("component"))
            )
        edges = stored(
            edges.join(lowest, "high").where(F.col("low") != F.col("least"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(lowest.select("high", F.col("least").alias("low")))
            .distinct(),
            "links",
        )
