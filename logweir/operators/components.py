"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations is logarithmic in the length of the longest path. Like a
combiner, each task first contracts the components among its local edges, which saves many iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.skew import with_group_totals
from logweir.session import runs_in_tasks
from logweir.storage.scratch import ScratchTable


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column undirected edge list with the minimum node of its component.

    The minimum nodes themselves are omitted from the result.
    """
    src, dst = edge_list.columns
    # Edges are always oriented from the higher node to the lower node.
    oriented = _distinct_edges(
        edge_list.select(F.greatest(src, dst), F.least(src, dst))
    )
    edges = ScratchTable(
        oriented.mapInArrow(_contract_local_components, oriented.schema)
    )
    while not _is_star_forest(edges.rows):
        with edges as previous_edges, ScratchTable(
            _large_star(previous_edges)
        ) as large_star_edges:
            edges = ScratchTable(_small_star(large_star_edges))
    return edges.rows.toDF("node", "component")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("high", "low").where(F.col("high") != F.col("low")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    nodes = by_node.agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("neighbour") < F.col("node")).alias("leaf"),
    )
    return nodes.where(F.col("leaf") & (F.col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_totals(
        _symmetrize_edges(edges), "node", {"lowest": F.min("neighbour")}
    )
    return _distinct_edges(
        adjacency.where(F.col("neighbour") > F.col("node")).select(
            "neighbour", F.least("lowest", "node")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    lower_neighbours = with_group_totals(edges, "high", {"lowest": F.min("low")})
    src = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(F.col("low"))
    return _distinct_edges(lower_neighbours.select(src, "lowest"))


@runs_in_tasks
def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges with a star forest that has the same connected components."""
    for edges in batches:
        nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
        high, low = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        labels = label_local_components(len(nodes), high, low)
        star_edges = pa.record_batch({"high": nodes, "low": nodes.take(labels)})
        yield star_edges.filter(labels != np.arange(len(nodes)))


def label_local_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``node_count - 1`` with the minimum node of their component, using one task's edges."""
    labels = np.arange(node_count)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
