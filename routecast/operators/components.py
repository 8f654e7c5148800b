"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.cluster import checkpoint

EDGES_PER_TASK = 1_000_000


def with_component(
    df: DataFrame,
    edges: DataFrame,
    key: str | None = None,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add a ``component`` column holding the minimum node id connected to each row's ``node``.

    ``edges`` has the bigint columns ``node`` and ``other``. ``key`` optionally names a bigint
    column in both inputs that identifies independent graphs.

    Each iteration range-partitions the edges into partitions of bounded size, which also splits the
    edges of high-degree nodes. Each task contracts the components within its partition, and only
    edges between contracted components carry over to the next iteration. A long path therefore
    takes a few iterations rather than one per edge. The first iteration always uses multiple
    partitions; a single partition is used only to finish a small remainder.
    """
    graph_id = F.col(key) if key else F.lit(0).cast("bigint")
    edges = _normalise_edges(edges.withColumn("graph", graph_id))
    schema = "graph bigint, member bigint, root bigint"
    mappings = []
    initial_partitions = max(df.sparkSession.sparkContext.defaultParallelism, 2)
    while n_edges := edges.count():
        if mappings and n_edges <= edges_per_task:
            # A single partition resolves all remaining edges and needs no sorting.
            mappings.append(
                checkpoint(edges.coalesce(1).mapInArrow(_merge_range, schema))
            )
            break
        n_partitions = max(
            math.ceil(n_edges / edges_per_task), 1 if mappings else initial_partitions
        )
        mapping_df = checkpoint(
            edges.repartitionByRange(n_partitions, "graph", "node", "other")
            .mapInArrow(_merge_range, schema)
            .groupBy("graph", "member")
            .agg(F.min("root").alias("root"))
        )
        mappings.append(mapping_df)
        edges = _normalise_edges(
            _relabel(_relabel(edges, "node", mapping_df), "other", mapping_df)
        )

    labelled_df = df.withColumns({"graph": graph_id, "component": F.col("node")})
    if mappings:
        roots_df = mappings.pop()
        for earlier_df in reversed(mappings):
            roots_df = _compose_relabellings(earlier_df, roots_df)
        labelled_df = _relabel(labelled_df, "component", roots_df)
    return labelled_df.select(*df.columns, "component")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.filter("node <> other").selectExpr(
        "graph", "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return checkpoint(canonical_df.distinct())


def _relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    lookup_df = roots_df.selectExpr("graph", f"member AS {column}", "root AS _root")
    return (
        df.join(lookup_df, ["graph", column], "left")
        .withColumn(column, F.coalesce("_root", column))
        .drop("_root")
    )


def _compose_relabellings(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Return the mapping equivalent to applying ``earlier_df`` and then ``later_df``."""
    later_only_df = later_df.join(earlier_df, ["graph", "member"], "left_anti")
    return checkpoint(_relabel(earlier_df, "root", later_df).unionByName(later_only_df))


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each non-root node in one edge partition to the minimum node of its local component."""
    batch_list = list(batches)
    if not batch_list:
        return
    graph, node, other = (
        column.to_numpy() for column in pa.Table.from_batches(batch_list).columns
    )

    # Assign dense indices in ascending node order, so that the minimum index is the minimum node.
    graph_ids = np.tile(graph, 2)
    endpoints = np.concatenate([node, other])
    order = np.lexsort((endpoints, graph_ids))
    graph_ids = graph_ids[order]
    endpoints = endpoints[order]
    is_first = np.r_[
        True, (graph_ids[1:] != graph_ids[:-1]) | (endpoints[1:] != endpoints[:-1])
    ]
    node_indices = np.empty_like(order)
    node_indices[order] = np.cumsum(is_first) - 1
    graph_ids = graph_ids[is_first]
    members = endpoints[is_first]

    roots = members[label_components(len(members), *np.split(node_indices, 2))]
    non_root = roots != members
    yield pa.record_batch(
        {
            "graph": graph_ids[non_root],
            "member": members[non_root],
            "root": roots[non_root],
        }
    )


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node in its component, by hooking and pointer jumping."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root
