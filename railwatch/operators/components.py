"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch.operators.joins import join_lookup
from railwatch.sources.folders import CheckpointChain


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``, the smallest node in its connected component.

    ``edges`` has ``node`` and ``neighbour`` columns and must list every edge in both directions. Each
    iteration assigns a node the minimum label among itself, its neighbours and the node its label points
    to. This pointer jumping speeds up convergence on long chains. Iteration stops when no label changes.
    Each result is checkpointed to the shared folder to truncate the lineage, replacing the previous one.

    The join key is skewed: hub nodes appear in many edges, and all nodes of a large component converge
    on one label. A skew-aware lookup join avoids shuffling those rows into a single task.
    """
    checkpoints = CheckpointChain("components")
    labels = checkpoints.advance(
        edges.groupBy("node").agg(
            F.least("node", F.min("neighbour")).alias("component")
        )
    )
    while True:
        shortcuts = labels.select("node", F.col("component").alias("neighbour"))
        candidates = join_lookup(
            edges.unionByName(shortcuts),
            labels.withColumnRenamed("node", "neighbour"),
            ["neighbour"],
        )
        min_labels = candidates.groupBy("node").agg(F.min("component").alias("offer"))
        updated = labels.join(min_labels, "node").select(
            "node",
            F.least("component", "offer").alias("component"),
            (F.col("offer") < F.col("component")).alias("changed"),
        )
        updated = checkpoints.advance(updated)
        labels = updated.drop("changed")
        if updated.filter("changed").isEmpty():
            return labels
