"""Groups of rows that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import written


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, label`` for every node in ``links`` (``a``, ``b``, both long): ``label`` is the smallest
    node reachable.

    Every node knows a smaller node of its group. In each pass it hears what its neighbours know,
    tells the node it knew before, and then takes over what the node it knows has learned. That
    doubles how far a label reaches, so the number of passes grows with the logarithm of the
    longest chain. Nodes and links stay spread over all tasks.
    """
    both = written(links.union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("label")), "labels")
    before, now = None, _total(labels)
    while now != before:
        heard = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("heard"))
        told = heard.join(labels, "node")
        known = labels.union(told.select("node", "heard")).union(told.select("label", "heard")).groupBy("node").agg(F.min("label").alias("label"))
        known = written(known, "labels")
        labels = written(known.join(known.select(F.col("node").alias("label"), F.col("label").alias("next")), "label").select("node", F.col("next").alias("label")), "labels")
        before, now = now, _total(labels)
    return labels


def _total(labels: DataFrame):
    """Labels only ever become smaller, so an equal total means that none changed."""
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
