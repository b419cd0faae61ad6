"""Connected components of documents, labelled by their minimum id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cinetally.operators.joins import join_salted
from cinetally.workspace import materialize


def propagate_min_ids(edges: DataFrame) -> DataFrame:
    """Link each document to its component's minimum id, given edges from `doc_id` to a smaller `linked_id`.

    Each iteration applies pointer jumping to the edge from a document to its minimum neighbor, and reattaches the
    document's other edges to that neighbor. Path lengths halve each time; stars only need the convergence check.
    """
    edges = _materialize_with_min_neighbor(edges.withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        is_min = col("linked_id") == col("best")
        min_edges = edges.filter(is_min).select("doc_id", "linked_id")
        next_hops = min_edges.toDF("linked_id", "beyond")
        shortcuts = join_salted(min_edges, next_hops, ["linked_id"], "left").select(
            "doc_id",
            coalesce("beyond", "linked_id").alias("linked_id"),
            col("beyond").isNotNull().alias("moved"),
        )
        edges = _materialize_with_min_neighbor(
            shortcuts.union(
                edges.filter(~is_min).select("linked_id", "best", lit(True))
            )
        )
    return edges.select("doc_id", "linked_id")


def _materialize_with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Deduplicate and materialize the edges, adding each document's minimum neighbor as `best`."""
    unique_edges = (
        edges.repartition("doc_id")
        .groupBy("doc_id", "linked_id")
        .agg(F.max("moved").alias("moved"))
    )
    return materialize(
        unique_edges.withColumn(
            "best", F.min("linked_id").over(Window.partitionBy("doc_id"))
        ),
        "links",
    )
