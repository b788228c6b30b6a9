"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.session import materialize


def _nearest(links: DataFrame, larger: bool) -> DataFrame:
    """Reattach each node's neighbours to the smallest node among them and itself.

    With ``larger`` only its larger neighbours move, else only the smaller ones
    and the node itself.  Hot nodes are split: the minimum is aggregated before
    the shuffle and written out, so the join can divide a node with many links.
    """
    if larger:
        around = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = materialize(around.groupBy("a").agg(F.least("a", F.min("b")).alias("least")).withColumnRenamed("a", "node"))
    met = around.join(least, F.col("a") == F.col("node"))
    if larger:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return materialize(moved.where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b long).

    Alternates large-star and small-star steps until every node hangs on the
    smallest one of its component, which takes a number of rounds that grows
    with the logarithm of the longest chain.  Links of a node to itself and
    repeated ones change nothing; nodes without other links are absent.
    """
    links, before = materialize(links.select("a", "b").where("a <> b").distinct()), None
    while True:
        links = _nearest(_nearest(links, larger=True), larger=False)
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
