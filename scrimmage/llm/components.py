"""Connected components over a graph of ids, robust to long paths and high-degree nodes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from scrimmage.llm.staging import Stage
from scrimmage.llm.tasks import Batches, map_batches, rebatch_by_group
from scrimmage.operators.joins import lookup_join

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_BATCH = 500_000


def connected_components(edges: DataFrame, checkpoint: Stage) -> DataFrame:
    """Map each node to the smallest id in its component, given edges from ``node`` to a smaller ``parent``.

    Root nodes have no output row. Each iteration halves path lengths by pointer jumping, then contracts the
    edges within each task. Edges are partitioned by ``node``, so a root with a third of all edges is spread
    across tasks, and adaptive query execution can handle the skew in the join.
    """
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = checkpoint(
            map_batches(partitioned_edges, _contract_batches, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        grandparents = edges.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        edges = lookup_join(edges, grandparents, ["parent"], "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def contract_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges between ``src_ids`` and ``dst_ids`` to a minimal set with the same connected components."""
    nodes, endpoints = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _contract_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_group(batches, "node", EDGES_PER_BATCH):
        yield contract_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("links")
    )
    return degrees.filter("has_parent = 1 AND links > 1").count() == 0
