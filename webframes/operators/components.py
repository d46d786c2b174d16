"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webframes.session import checkpoint_root

EDGES_PER_TASK = 500_000

def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b), where
    component is the least node that can be reached.

    Alternates two steps until the edges no longer change: every node hands
    its larger neighbours to its least neighbour, then its smaller ones.  The
    passes grow with the logarithm of the longest path, not with its length.
    Each pass is checkpointed.  Loops and edges with a null end are ignored,
    but a node that has only a loop is still returned.
    """
    checkpoint_root(edges.sparkSession)
    # Every edge points from the larger to the smaller node.
    every = (edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    loops = every.filter(F.col("a") == F.col("b")).select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = every.filter(F.col("a") != F.col("b"))
    before, now = None, _fingerprint(links)
    tasks = -(-now[0] // EDGES_PER_TASK) or 1
    while now != before:
        before = now
        links = _hand_over(links.coalesce(tasks), tasks).checkpoint()
        now = _fingerprint(links)
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return found.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hand_over(links: DataFrame, tasks: int) -> DataFrame:
    """One pass: larger neighbours first, then smaller ones.  Steps between
    shuffles run in ``tasks`` tasks, as the edges are few and narrow."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    larger = (both.filter(F.col("b") > F.col("a")).join(least, "a")
              .select(F.col("b").alias("a"), F.col("least").alias("b")).coalesce(tasks).distinct().coalesce(tasks))
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    handed = (larger.join(least, "a").filter(F.col("b") != F.col("least"))
              .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return (handed.unionByName(least.select("a", F.col("least").alias("b"))).coalesce(tasks)
            .distinct().coalesce(tasks))
