"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from lakeferry.llm.frames import store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes are omitted. Each iteration makes a node's smallest neighbour its parent, reconnects
    its other smaller neighbours to that parent, and halves paths by pointer jumping. Both sides of
    every join are materialized, which lets Spark split the skewed partition of a large component.
    """
    edges = store(_orient_edges(edge_list.toDF("one", "other")), "links")
    while True:
        parents = edges.groupBy("node").agg(
            F.min("lower").alias("root"),
            (F.min("lower") < F.max("lower")).alias("is_torn"),
        )
        parents = store(parents, "parents")
        grandparents = parents.select(
            col("node").alias("root"), col("root").alias("grandparent")
        )
        ancestors = parents.join(grandparents, "root", "left")
        if ancestors.where(col("is_torn") | col("grandparent").isNotNull()).isEmpty():
            return parents.select("node", "root")
        shortcuts = ancestors.select("node", coalesce("grandparent", "root"))
        reparented = edges.join(parents.where("is_torn"), "node").select(
            "lower", "root"
        )
        edges = store(
            _orient_edges(shortcuts.union(reparented).toDF("one", "other")), "links"
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("one", "other")
    return edges.where(col("one") != col("other")).select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("lower")
    )
