"""Connected components of contributors and the articles they have edited repeatedly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from revloom.graph.links import build_repeat_editor_edges
from revloom.skew.joins import HotKeys, salted_join
from revloom.sources.scratch import Snapshot, snapshot


def find_collaboration_components(revisions: DataFrame) -> DataFrame:
    """Return each repeat editor's ``component``, identified by its minimum ``aid``, and its size."""
    edges = snapshot(build_repeat_editor_edges(revisions), "links")
    # Represent each contributor by their minimum article id, so the graph contains only articles.
    representatives = snapshot(
        edges.rows.groupBy("contributor").agg(F.min("aid").alias("vertex")), "homes"
    )
    article_edges = salted_join(
        edges.rows, representatives.rows, ["contributor"], n_rows=edges.n_rows
    )
    labels = label_connected_components(
        article_edges.select(col("aid").alias("a"), col("vertex").alias("b"))
    )

    articles = edges.rows.select(col("aid").alias("vertex")).distinct()
    vertices = representatives.rows.unionByName(articles, allowMissingColumns=True)
    labelled = HotKeys(representatives.rows, ["vertex"], representatives.n_rows).join(
        vertices, labels, "left"
    )
    members = snapshot(
        labelled.withColumn("label", coalesce("label", "vertex")), "members"
    )

    is_contributor = col("contributor").isNotNull()
    sizes = members.rows.groupBy("label").agg(
        F.min("vertex").alias("component"),
        count_if(is_contributor).alias("n_contributors"),
        count_if(~is_contributor).alias("n_articles"),
    )
    with_sizes = salted_join(
        members.rows.filter(is_contributor),
        sizes,
        ["label"],
        n_rows=representatives.n_rows,
    )
    return with_sizes.select("contributor", "component", "n_contributors", "n_articles")


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each vertex a component ``label``, given edges between integer ids ``a`` and ``b``.

    Vertices with only self-loops are omitted. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): every vertex merges into its neighbour with the lowest hash. The graph
    shrinks by a constant factor each iteration, so even long chains take O(log n) iterations.
    """
    graph = snapshot(_canonicalize_edges(edges), "edges")
    merges: list[Snapshot] = []
    while graph.n_rows:
        merge = snapshot(_min_neighbour_labels(graph.rows, seed=len(merges)), "merges")
        contracted = snapshot(
            _canonicalize_edges(_relabel_edges(graph, merge.rows)), "edges"
        )
        graph.discard()
        graph = contracted
        merges.append(merge)
    if not merges:
        return graph.rows.toDF("vertex", "label")

    labels = merges.pop().rows
    for merge in reversed(merges):
        final_labels = labels.toDF("label", "final")
        joined = salted_join(merge.rows, final_labels, ["label"], "left", merge.n_rows)
        labels = joined.select("vertex", coalesce("final", "label").alias("label"))
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a < b").distinct()


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("a", "b")
    candidates = edges.withColumn("vertex", explode(endpoints)).withColumn(
        "offer", explode(endpoints)
    )
    min_hash_label = min_by("offer", xxhash64(lit(seed), "offer"))
    return candidates.groupBy("vertex").agg(min_hash_label.alias("label"))


def _relabel_edges(graph: Snapshot, labels: DataFrame) -> DataFrame:
    edges = graph.rows
    for endpoint in ("a", "b"):
        hot_keys = HotKeys(graph.rows, [endpoint], graph.n_rows)
        edges = hot_keys.join(edges, labels.toDF(endpoint, f"new_{endpoint}"))
    return edges.select(col("new_a").alias("a"), col("new_b").alias("b"))
