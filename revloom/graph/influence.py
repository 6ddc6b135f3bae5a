"""Contributor influence, measured by PageRank over consecutive revisions."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from revloom.operators.filters import filter_attributed
from revloom.operators.histories import apply_timeline_window, deduplicate_revisions
from revloom.skew.joins import HotKeys
from revloom.skew.windows import SlicedWindow, lag
from revloom.sources.scratch import Snapshot, snapshot

# Teleport and dangling-vertex mass goes to a virtual pool vertex, which redistributes it uniformly.
# Each iteration is then just a join and a sum, so several iterations can run as one query.
_POOL_VERTEX_ID = -1
_ITERATIONS_PER_SNAPSHOT = 7


def compute_contributor_influence(
    revisions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each contributor's PageRank ``score`` on ``build_succession_edges``. Scores sum to 1."""
    scores = page_rank(build_succession_edges(revisions), iterations, damping)
    return scores.withColumnRenamed("vertex", "contributor")


def build_succession_edges(revisions: DataFrame) -> DataFrame:
    """Count, as ``weight``, how often a revision by ``source`` directly follows one by ``target``.

    Hidden contributors' revisions are skipped. A revision with no predecessor, or one that follows
    the same contributor, yields a self-loop of weight 0, which keeps the contributor in the graph.
    """

    def add_previous_contributor(df: DataFrame, window: SlicedWindow) -> DataFrame:
        edits = filter_attributed(deduplicate_revisions(df, "ts", "contributor"))
        return window.with_columns(edits, before=lag("contributor"))

    edges = apply_timeline_window(revisions, add_previous_contributor).select(
        col("contributor").alias("source"),
        coalesce("before", "contributor").alias("target"),
    )
    weight = count_if(col("source") != col("target"))
    return edges.groupBy("source", "target").agg(weight.alias("weight"))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the ``score`` of each ``vertex`` after a fixed number of synchronous iterations.

    Every vertex must be the ``source`` of an edge, even if its weight is 0. A dangling vertex
    (one with no outgoing weight) distributes its score uniformly over all vertices.
    """
    graph = snapshot(edges, "edges")
    out_weights = graph.rows.groupBy("source").sum("weight").toDF("vertex", "total")
    vertices = snapshot(
        out_weights.withColumn("id", monotonically_increasing_id()), "vertices"
    )
    transitions = snapshot(_build_transitions(graph, vertices, damping), "flows")
    # When score reaches a vertex, credit the pool with the part that teleports next iteration.
    to_pool = transitions.rows.groupBy("source").agg(
        F.sum(expr("share * leak")).alias("share")
    )
    all_transitions = transitions.rows.drop("leak").unionByName(
        to_pool.withColumn("target", lit(_POOL_VERTEX_ID))
    )

    # Start with all mass in the pool, so one extra iteration initialises the scores uniformly.
    scores = edges.sparkSession.range(_POOL_VERTEX_ID, _POOL_VERTEX_ID + 1).withColumn(
        "score", lit(1.0)
    )
    current_snapshot = None
    with HotKeys(transitions.rows, ["source"], transitions.n_rows).pinned(
        all_transitions
    ) as join_transitions:
        for batch in batched(range(iterations + 1), _ITERATIONS_PER_SNAPSHOT):
            for _ in batch:
                contributions = join_transitions(
                    scores.toDF("source", "score")
                ).groupBy("target")
                scores = contributions.agg(expr("sum(score * share) AS score"))
            previous_snapshot, current_snapshot = current_snapshot, snapshot(
                scores, "scores"
            )
            scores = current_snapshot.rows
            if previous_snapshot:
                previous_snapshot.discard()
    return vertices.rows.join(scores.toDF("id", "score"), "id").select(
        "vertex", "score"
    )


def _build_transitions(
    graph: Snapshot, vertices: Snapshot, damping: float
) -> DataFrame:
    """Return each transition's probability (``share``) and its target's teleport rate (``leak``)."""
    teleport_rate = when(col("total") > 0, 1 - damping).otherwise(1.0).alias("leak")
    sources = vertices.rows.toDF("source", "total", "sender")
    targets = vertices.rows.select(col("vertex").alias("target"), "id", teleport_rate)
    edges = graph.rows.filter("weight > 0")
    for endpoint, vertex_attrs in (("source", sources), ("target", targets)):
        edges = HotKeys(graph.rows, [endpoint], graph.n_rows).join(edges, vertex_attrs)
    edge_transitions = edges.select(
        "sender", "id", damping * col("weight") / col("total"), "leak"
    )
    from_pool = targets.select(
        lit(_POOL_VERTEX_ID), "id", lit(1 / max(vertices.n_rows, 1)), "leak"
    )
    return edge_transitions.union(from_pool).toDF("source", "target", "share", "leak")
