"""Shortest-path distances between contributors in the co-editing graph."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from revloom.graph.links import build_edge_lookups, build_repeat_editor_edges
from revloom.sources.scratch import read_snapshots, snapshot


def collaboration_distance(revisions: DataFrame, source: str) -> DataFrame:
    """Return each contributor's ``distance`` in hops from ``source``.

    Repeat editors of the same article are one hop apart. The breadth-first search goes through
    articles, so co-editor pairs are never materialised. Edges are partitioned once, and each
    iteration shuffles only its frontier. Unreachable contributors are omitted.
    """
    edges = snapshot(build_repeat_editor_edges(revisions), "links")
    start = (
        edges.rows.filter(col("contributor") == source).select("contributor").distinct()
    )
    frontiers = [snapshot(start.withColumn("distance", lit(0)), "ring")]
    with ExitStack() as stack:
        edge_lookups = build_edge_lookups(edges, stack)
        while frontiers[-1].n_rows:
            articles = (
                edge_lookups["contributor"](frontiers[-1].rows).select("aid").distinct()
            )
            neighbours = edge_lookups["aid"](articles).select("contributor").distinct()
            # Neighbours that were already visited can only be in the last two frontiers.
            unvisited = neighbours.join(
                read_snapshots(frontiers[-2:]), "contributor", "left_anti"
            )
            frontiers.append(
                snapshot(unvisited.withColumn("distance", lit(len(frontiers))), "ring")
            )
    return read_snapshots(frontiers)
