"""Link-graph analytics: in-degree, host matrix, BFS depth, PageRank and
host components.

Iterative algorithms cut their lineage every step with ``checkpoint()``,
which writes to the shared ``spark.checkpoint.dir``: plans stay small and a
lost executor never forces a replay of earlier iterations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webframes.functions.urls import url_host
from webframes.operators.components import connected_components
from webframes.operators.frontier import linking_pages
from webframes.session import checkpoint_root, partitions_for, shuffle_partitions


def record_edges(links: DataFrame) -> DataFrame:
    """(src, dst) for every stored link of a record with a url (repeats kept)."""
    return (links.filter(F.col("url").isNotNull())
            .select(F.col("url").alias("src"), F.explode("outlinks").alias("dst")))


def url_in_degree(links: DataFrame) -> DataFrame:
    """Per link target: distinct linking pages and containing records."""
    return linking_pages(links)


def top_linked_urls(links: DataFrame, k: int = 100) -> DataFrame:
    """The k targets with most distinct linking pages, ties by url.

    ``orderBy().limit()`` plans a per-task top-k followed by a merge of k
    rows per task; the final window numbers at most k rows.
    """
    top = (linking_pages(links).select("url", "in_links")
           .orderBy(F.col("in_links").desc(), F.col("url").asc()).limit(k))
    order = Window.orderBy(F.col("in_links").desc(), F.col("url").asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def host_link_matrix(links: DataFrame) -> DataFrame:
    """Links and distinct (page, link) pairs per (src_host, dst_host)."""
    e = record_edges(links).select(
        "src", "dst", url_host("src").alias("src_host"), url_host("dst").alias("dst_host"))
    e = e.filter(F.col("src_host").isNotNull() & F.col("dst_host").isNotNull())
    return e.groupBy("src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("src", "dst").alias("pairs"))


def crawl_depth(starts: DataFrame, links: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Least number of stored links from any start URL to each reachable URL.

    Breadth-first: each level joins the newly reached URLs with the edge
    list and removes everything reached before; it stops when a level adds
    nothing.  Each level is checkpointed, and the visited set is the union
    of the stored levels.
    """
    checkpoint_root(starts.sparkSession)
    edges = record_edges(links).distinct().checkpoint()
    level = starts.select("url").distinct().withColumn("depth", F.lit(0)).checkpoint()
    levels = [level]
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        frontier = level.select(F.col("url").alias("src"))
        reached = frontier.join(edges, "src").select(F.col("dst").alias("url")).distinct()
        visited = reduce(DataFrame.unionByName, [lv.select("url") for lv in levels])
        level = (reached.join(visited, "url", "left_anti")
                 .withColumn("depth", F.lit(depth)).checkpoint())
        if level.isEmpty():
            break
        levels.append(level)
    return reduce(DataFrame.unionByName, levels).select("url", F.col("depth").cast("int"))


def _numbered_nodes(links: DataFrame, partitions: int) -> tuple[DataFrame, int]:
    """(id, url) of all record urls and link targets, dealt by id, and the
    seed with which a url's hash gives its id.  If two urls share a hash,
    the next seed is tried."""
    urls = (links.filter(F.col("url").isNotNull()).select("url")
            .unionByName(links.select(F.explode("outlinks").alias("url"))))
    seed = 0
    while True:
        nodes = (urls.groupBy(_node_id("url", seed).alias("id"))
                 .agg(F.min("url").alias("url"), F.max("url").alias("other"))
                 .repartition(partitions, "id").checkpoint())
        if nodes.filter(F.col("url") != F.col("other")).isEmpty():
            return nodes.select("id", "url"), seed
        seed += 1


def _node_id(url: str, seed: int) -> Column:
    return F.xxhash64(url, F.lit(seed))


def link_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
              block: int = 10) -> DataFrame:
    """PageRank over the stored link graph.

    Nodes are all record urls and link targets; edges are distinct
    (url, target) pairs without self-links.  Pages without out-links spread
    their rank evenly over all nodes, so ranks sum to 1.

    Because that spread equals the uniform teleport vector, the ranks are
    the normalised solution x / sum(x) of x = (1 - d)/N + d * A x, where A
    holds the real edges only.  That iteration needs no global sum per
    step: ``block`` steps run as one plan, the block's result is
    checkpointed, and one aggregate checks the largest relative change of
    the last step.  A single sum normalises at the end.

    Urls are numbered, and edges and ranks stay where their page's number
    puts them, so a step moves only the sums that flow into each page.  The
    loop's shuffles use partitions sized to the edge count.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    stored = links.agg(F.sum(F.size("outlinks"))).first()[0] or 0
    with shuffle_partitions(spark, partitions_for(spark, stored)) as partitions:
        nodes, seed = _numbered_nodes(links, partitions)
        edges = (record_edges(links).filter(F.col("src") != F.col("dst"))
                 .select(_node_id("src", seed).alias("src"), _node_id("dst", seed).alias("dst"))
                 .distinct().repartition(partitions, "src").sortWithinPartitions("src").checkpoint())
        return _power_iteration(nodes, edges, damping, tolerance, block)


def _power_iteration(urls, edges, damping, tolerance, block):
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    nodes = (urls.select("id").join(out_deg, "id", "left")
             .select("id", F.coalesce("out", F.lit(0)).alias("out")).sortWithinPartitions("id").checkpoint())
    n = nodes.count()
    if n == 0:
        return urls.select("url", F.lit(None).cast("double").alias("rank"))
    teleport = (1.0 - damping) / n
    x = nodes.select("id", "out", F.lit(1.0 / n).alias("rank"))

    def step(ranks: DataFrame) -> DataFrame:
        # Each step reads the previous ranks once: the node list, not the
        # previous step, supplies the rows, so a block's plan grows linearly.
        contrib = (edges.join(ranks.filter(F.col("out") > 0)
                              .select(F.col("id").alias("src"),
                                      (F.col("rank") / F.col("out")).alias("c")), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum("c").alias("inflow")))
        return (nodes.join(contrib, "id", "left")
                .select("id", "out",
                        (F.lit(teleport) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                        .alias("rank")))

    while True:
        for _ in range(block - 1):
            x = step(x)
        last = x.select("id", F.col("rank").alias("prev"))
        x = step(x).join(last, "id").checkpoint()
        change = x.agg(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank"))).first()[0]
        x = x.select("id", "out", "rank")
        if change is None or change < tolerance:
            break
    total = x.agg(F.sum("rank")).first()[0]
    return urls.join(x, "id").select("url", (F.col("rank") / F.lit(total)).alias("rank")).checkpoint()


def host_components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected host graph, each labelled by
    its least host."""
    linked = links.filter(F.col("url").isNotNull()).select(url_host("url").alias("a"), "outlinks")
    pairs = linked.select("a", F.explode("outlinks").alias("t")).select("a", url_host("t").alias("b"))
    # A loop for every host keeps those without links to others.
    loops = (linked.select("a").unionByName(pairs.select(F.col("b").alias("a")))
             .select("a", F.col("a").alias("b")))
    return (connected_components(pairs.unionByName(loops))
            .select(F.col("node").alias("host"), "component"))
