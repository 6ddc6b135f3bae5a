"""Group near-duplicates into connected components, first per task and then across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from revloom.graph.components import label_connected_components
from revloom.llm.lookups import LookupTable
from revloom.sources.scratch import snapshot


class UnionFind:
    """Vectorized union-find that reduces any number of edges to a spanning forest."""

    def __init__(self, n_nodes: int):
        self._parents = np.arange(n_nodes)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Merge the sets containing ``src[i]`` and ``dst[i]`` for every ``i``."""
        while len(src):
            src, dst = self._roots(src), self._roots(dst)
            is_disjoint = src != dst
            src, dst = (
                np.minimum(src, dst)[is_disjoint],
                np.maximum(src, dst)[is_disjoint],
            )
            np.minimum.at(self._parents, dst, src)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots. A root is the smallest node in its set."""
        nodes = np.flatnonzero(self._parents != np.arange(len(self._parents)))
        return nodes, self._roots(nodes)

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        parents = self._parents
        while not np.array_equal(grandparents := parents[parents[nodes]], nodes):
            parents[nodes] = grandparents
            nodes = grandparents
        return nodes


def with_group_representatives(
    vertices_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Set the ``leader`` of each ``vertex`` to the minimum leader in its connected component.

    Edge endpoints are read from columns ``a`` and ``b``.
    """
    labels_df = label_connected_components(edges_df).join(
        vertices_df.select("vertex", "leader"), "vertex"
    )
    linked_df = snapshot(labels_df, "linked").rows
    groups_df = linked_df.groupBy("label").agg(
        F.min("leader").alias("least"), count("*").alias("size")
    )
    representatives_df = LookupTable(groups_df, ["label"], uses="size").attach(
        linked_df, spread_by="vertex"
    )
    joined_df = vertices_df.join(
        representatives_df.select("vertex", "least"), "vertex", "left"
    )
    return joined_df.withColumn("leader", coalesce("least", "leader")).drop("least")
