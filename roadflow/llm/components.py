"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step materializes a partial aggregate and joins it back in a form that adaptive query execution
can split, so no task has to collect all of a node's neighbours. Between steps, each task contracts
the components within its own partition of the edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from roadflow.llm.workspace import Workspace
from roadflow.settings import GROUP_ROWS


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to its local component's minimum ID."""
    edge_batches = [np.column_stack(batch.columns) for batch in batches]
    nodes, edges = np.unique(
        np.concatenate([np.zeros((0, 2), np.int64), *edge_batches]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _large_star(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = edges.join(workspace.table(min_neighbours), "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = edges.join(workspace.table(min_neighbours), "node")
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_higher", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("all"), F.sum("is_higher").alias("down")
    )
    return degrees.filter((col("down") > 0) & (col("all") > 1)).count() == 0


def connected_components(workspace: Workspace, pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, its component's minimum ID.

    Root nodes have no row of their own.
    """
    edges = workspace.table(pairs)
    num_partitions = 1 + edges.count() // GROUP_ROWS.of(workspace.spark)

    def contract_locally(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions).mapInArrow(
            _local_stars, "node long, root long"
        )

    edges = workspace.replace(edges, contract_locally(edges))
    while not _is_star_forest(edges):
        with Workspace(workspace.spark, workspace.purpose) as step_workspace:
            edges = workspace.replace(edges, _large_star(step_workspace, edges))
            edges = workspace.replace(
                edges, contract_locally(_small_star(step_workspace, edges))
            )
    return edges
