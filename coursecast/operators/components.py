"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.plans.outputs import materialize


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours hang on the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _towards_root(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours hang on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (``node``, ``component``).

    ``links`` has two columns of node numbers, in any direction and with repeats.
    Alternating star contraction: no step holds a component in one task, and the
    number of rounds grows with the logarithm of the longest chain. Each round is
    stored in the shared folder, so a lost executor repeats one round at most.
    Nodes without a link to another node are not in the result; a link with a
    NULL end is ignored.
    """
    a, b = (F.col(name) for name in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
    links = materialize(spark, links.where("a > b").distinct(), "links")
    state = None
    while True:
        links = materialize(spark, _towards_root(_towards_smaller(links)), "links")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
