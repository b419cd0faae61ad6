"""PageRank and connected components over edge tables with `source` and `target` node ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cinetally.operators.joins import LookupJoin, join_lookup
from cinetally.workspace import materialize

_ITERATIONS_PER_CHECKPOINT = 3
# Node ids are 32-bit, so this id cannot collide with a real node.
_POOL_NODE_ID = 1 << 32


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank `score` of each `node` after a fixed number of synchronous iterations from 1/N.

    A node distributes its score over its outgoing edges in proportion to their `weight`. Dangling nodes,
    which have no outgoing edges, distribute it uniformly over all nodes.
    """
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight")
    )
    nodes = materialize(nodes.join(out_weights, "node", "left"), "pagerank-nodes")
    node_count = nodes.count()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("score"))
    links = materialize(_links_with_pool(nodes, edges, node_count), "pagerank-links")

    # The pool node's uniform links provide both the initial scores and the teleport distribution.
    from_pool = col("source") == _POOL_NODE_ID
    scores = links.filter(from_pool).select(
        col("target").alias("source"), col("share").alias("score")
    )
    outgoing_score = damping * col("score") + when(from_pool, 1 - damping).otherwise(
        0.0
    )
    with LookupJoin.repeated(links, ["source"]) as outgoing_links:
        for iteration in range(1, iterations + 1):
            scores = (
                outgoing_links.join(scores, lookup_rows=node_count + 1)
                .groupBy("target")
                .agg(F.sum(col("share") * outgoing_score).alias("score"))
                .withColumnRenamed("target", "source")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores, "pagerank-scores")
    return scores.filter(~from_pool).select(
        col("source").cast("int").alias("node"), "score"
    )


def _links_with_pool(nodes: DataFrame, edges: DataFrame, node_count: int) -> DataFrame:
    """Return the transition weight (`share`) from each source to each target, including a virtual pool node.

    The pool receives a copy of every contribution to a dangling node, so it always holds their total
    score, which it redistributes uniformly. Each iteration then needs only one join and one sum, with no
    global aggregation in between, and nodes without incoming edges are not dropped.
    """
    sources = nodes.withColumnRenamed("node", "source")
    transitions = join_lookup(
        edges, sources, ["source"], lookup_rows=node_count
    ).select("source", "target", (col("weight") / col("out_weight")).alias("share"))
    pool_out_links = nodes.select(
        lit(_POOL_NODE_ID).alias("source"),
        col("node").alias("target"),
        lit(1 / node_count).alias("share"),
    )
    links = transitions.unionByName(pool_out_links)
    is_dangling = col("out_weight").isNull()
    pool_in_links = (
        join_lookup(
            links,
            nodes.withColumnRenamed("node", "target"),
            ["target"],
            lookup_rows=node_count,
        )
        .filter(is_dangling | (col("source") == _POOL_NODE_ID))
        .groupBy("source")
        .agg(
            lit(_POOL_NODE_ID).alias("target"),
            F.sum(when(is_dangling, col("share")).otherwise(0.0)).alias("share"),
        )
    )
    return links.unionByName(pool_in_links)


def connected_components(edges: DataFrame, node_count: int) -> DataFrame:
    """Label each `node` in the undirected `edges` with its `component`, identified by one member's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash, which shrinks the graph by a constant factor per iteration, even for
    a long chain. `node_count` is an upper bound on the number of nodes.
    """
    endpoints = explode(array("source", "target")).alias("node")
    edges = materialize(edges.select("source", "target"), "component-edges")
    labels = edges.select(endpoints).distinct().withColumn("component", col("node"))
    iteration = 0
    while not edges.isEmpty():
        iteration += 1
        source_hash, target_hash = (
            xxhash64(endpoint, lit(iteration)) for endpoint in ("source", "target")
        )
        min_hash_endpoint = when(source_hash < target_hash, col("source")).otherwise(
            col("target")
        )
        merges = materialize(
            edges.select(
                endpoints,
                min_hash_endpoint.alias("candidate"),
                least(source_hash, target_hash).alias("rank"),
            )
            .groupBy("node")
            .agg(min_by("candidate", "rank").alias("merged_into")),
            "component-merges",
        )
        labels = _relabel_nodes(labels, "component", merges, node_count)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            labels = materialize(labels, "component-labels")
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "source", merges, node_count),
            "target",
            merges,
            node_count,
        )
        edges = materialize(
            contracted.filter(col("source") != col("target"))
            .select(
                least("source", "target").alias("source"),
                greatest("source", "target").alias("target"),
            )
            .distinct(),
            "component-edges",
        )
    return labels.select("node", "component")


def _relabel_nodes(
    df: DataFrame, column: str, merges: DataFrame, node_count: int
) -> DataFrame:
    """Replace each node id in `column` with the id of the node it was merged into."""
    joined = join_lookup(
        df, merges.withColumnRenamed("node", column), [column], "left", node_count
    )
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )
