"""Consolidating owner CRIDs that are linked through shared owner names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.functions.text import normalize_name
from mailmetrics.operators.components import min_label_components


def owner_crid_components(owners: DataFrame) -> DataFrame:
    """Each owner CRID with the smallest CRID of its component and the component's size.

    Two CRIDs are linked when rows of both carry the same normalised owner name
    (trimmed, inner white space collapsed, lower-cased); components are the
    transitive closure. A CRID with no link is a component of one.
    """
    nodes = owners.select(F.col("mail_owner_crid").alias("node")).where(F.col("node").isNotNull())
    edges = owners.select(F.col("mail_owner_crid").alias("node"),
                          normalize_name(F.col("mail_owner_name")).alias("attr"))
    labels = min_label_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("mail_owner_crid"), F.col("label").alias("component_crid"), "component_size")
