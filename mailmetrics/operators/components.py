"""Connected components by alternating star contractions.

Every round points each node's neighbours at the smallest node among them, first the
larger neighbours, then the smaller ones. Chains halve instead of shrinking by one hop,
so the rounds grow with the logarithm of the longest chain, and the loop simply runs
until the edges stop changing. Each round is a few partial aggregates and joins on edge
rows, never a collected neighbourhood; lineage is cut with a reliable checkpoint in the
shared folder, so a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.session import shared_dir


def _edge_sum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node of their component.

    ``edges`` has two columns of one orderable type, in either direction and possibly
    repeated; rows with a NULL end and loops are ignored. Returns ``node`` and ``label``
    for every node that has an edge to another node.
    """
    shared_dir(edges.sparkSession)
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))).distinct().checkpoint()
    before = _edge_sum(edges)
    while True:
        ends = edges.union(edges.select("b", "a"))
        low = ends.groupBy("a").agg(F.min("b").alias("low"))
        edges = (ends.join(low, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(low, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low).distinct().checkpoint())
        after = _edge_sum(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
                edges.select("b", "b").distinct())
        before = after


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id it is linked to through shared attributes.

    ``nodes`` has ``node``; ``edges`` has ``node`` and ``attr`` (a node-to-attribute
    link). An attribute shared by many nodes links each of them to its smallest node, so
    it adds one edge per node. Returns ``node`` and ``label``.
    """
    links = edges.select("node", "attr").where(F.col("node").isNotNull() & F.col("attr").isNotNull())
    first = links.groupBy("attr").agg(F.min("node").alias("first"))
    labels = connected_components(links.join(first, "attr").select("node", "first"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))
