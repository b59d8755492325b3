"""Connected components of large graphs by alternating star contraction.

Every round re-hangs edges onto the smallest neighbour of each node, first for the larger
neighbours and then for the smaller ones. Paths shrink by a constant factor a round, so
the number of rounds grows with the logarithm of the longest chain, in whatever order its
ids come. At the end each node hangs on the smallest id of its component.

Minimums are partial aggregates and the joins are plain sort-merge joins, so adaptive
execution can split a node with very many neighbours. Each round is checkpointed to the
shared folder to cut the lineage. A round has many short steps, so their tasks follow the
number of edges, not the session's shuffle partitions: a small graph leaves few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.lookup import attach_by_key
from ledgerloom.session import work_dir

#: A step has one task for so many edges, but so many tasks at least.
TASK_EDGES = 100_000
LEAST_TASKS = 8


def _hang(edges: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself."""
    around = edges
    if larger:
        around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # ``a`` is the larger end of an edge, so a node's smaller neighbours are its ``b``.
    lowest = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    hung = around.join(lowest, "a")
    if larger:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest.select("a", F.col("low").alias("b")))
    return hung.where("a > b").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``edges`` (columns ``a, b``) but the smallest of its component.

    ``label`` is that smallest id. Null ends, loops and repeated edges are ignored.
    """
    work_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("link"))
    edges = edges.where("link").select("a", "b").distinct().checkpoint()
    state = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        state = size
        tasks = max(LEAST_TASKS, -(-size[0] // TASK_EDGES))
        edges = _hang(_hang(edges.coalesce(tasks), larger=True, tasks=tasks), larger=False, tasks=tasks).checkpoint()


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes``: column ``node`` (distinct ids). ``edges``: columns ``node`` and ``value``;
    nodes that share a value are linked. Returns ``node, label``.
    """
    edges = edges.select("node", "value").distinct()
    lowest = edges.groupBy("value").agg(F.min("node").alias("first"))
    links = attach_by_key(edges, lowest, "value", salt_by=("node", "value")).select(F.col("node").alias("a"), F.col("first").alias("b"))
    labels = connected_components(links)
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes sharing the label (salted join back)."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return attach_by_key(labels, sizes, "label", salt_by=("node",))
