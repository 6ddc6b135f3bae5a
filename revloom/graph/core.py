"""The k-core of the contributor-article graph."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from revloom.functions.expressions import null_to_zero
from revloom.graph.links import (
    VERTEX_COLUMNS,
    build_edge_lookups,
    build_repeat_editor_edges,
)
from revloom.sources.scratch import Snapshot, snapshot


def collaboration_core(revisions: DataFrame, min_links: int = 3) -> DataFrame:
    """Return the contributors in the k-core of the repeat-editor graph, with k = ``min_links``.

    Alternately prunes contributors and articles with degree below k until none remain. Edges are
    not reshuffled: an iteration shuffles only the pruned vertices and the degrees of the others.
    """
    edges = snapshot(build_repeat_editor_edges(revisions), "links")
    is_low_degree = col("n_left") < min_links

    def snapshot_degrees(df: DataFrame) -> Snapshot:
        return snapshot(df, "members", n_weak=count_if(is_low_degree))

    counts = [count("*").alias("n_left"), count("*").alias("n_links")]
    degrees = {
        side: snapshot_degrees(edges.rows.groupBy(side).agg(*counts))
        for side in VERTEX_COLUMNS
    }
    # Sides whose low-degree vertices have not yet been subtracted from their neighbours' degrees.
    pending_sides = [side for side in VERTEX_COLUMNS if degrees[side].metrics["n_weak"]]
    with ExitStack() as stack:
        edge_lookups = build_edge_lookups(edges, stack)
        while pending_sides:
            side = pending_sides.pop()
            (other_side,) = set(VERTEX_COLUMNS) - {side}
            removed_counts = (
                edge_lookups[side](degrees[side].rows.filter(is_low_degree))
                .groupBy(other_side)
                .count()
            )
            previous = degrees[other_side]
            remaining = (
                previous.rows if pending_sides else previous.rows.filter(~is_low_degree)
            )
            new_degree = (col("n_left") - null_to_zero("count")).alias("n_left")
            updated = remaining.join(removed_counts, other_side, "left").select(
                other_side, new_degree, "n_links"
            )
            degrees[other_side] = snapshot_degrees(updated)
            previous.discard()
            pending_sides = (
                [other_side] if degrees[other_side].metrics["n_weak"] else []
            )
    core = degrees["contributor"].rows.filter(~is_low_degree)
    return core.toDF("contributor", "n_core_articles", "n_articles")
