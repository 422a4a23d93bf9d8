"""Connected components of a graph whose edges are rows.

Alternates two star contractions until every edge leads to its component: every
node sends its larger neighbours, then its smaller ones, to the smallest
neighbour it knows. Long chains shrink in a logarithmic number of steps. A node
with very many edges is first reduced to one minimum in each task, and the join
that sends the minimum back can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def _contracted(links: DataFrame) -> DataFrame:
    """One step for edges from a larger node (a) to a smaller one (b)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
    larger = links.join(least, "b").select("a", F.col("m").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (long columns a and b):
    the component is the smallest node reachable. Loops and repeated edges have
    no effect; no edges give no rows."""
    shared_dir(edges.sparkSession)
    links = (edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while True:
        # Done when no node has two edges down and none that is reached leads on.
        onward = links.select("a").join(links.select(F.col("b").alias("a")), "a", "left_semi")
        if links.groupBy("a").count().filter("count > 1").isEmpty() and onward.isEmpty():
            break
        links = _contracted(links).checkpoint()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def joined(found: DataFrame, edges: DataFrame) -> DataFrame:
    """The components of ``found`` after more edges: only the components that
    these touch are worked on."""
    old = found.select(F.col("node").alias("a"), "component")
    ends = edges.join(old, "a", "left").select(F.coalesce("component", "a").alias("a"), "b")
    ends = ends.join(old.withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("component", "b").alias("b"))
    moved = components(ends).select(F.col("node").alias("component"), F.col("component").alias("now"))
    kept = found.join(moved, "component", "left").select("node", F.coalesce("now", "component").alias("component"))
    return kept.unionByName(moved.select(F.col("component").alias("node"), F.col("now").alias("component"))).distinct()
