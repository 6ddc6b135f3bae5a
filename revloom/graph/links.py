"""Edges between contributors and articles. Hidden contributors are excluded."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from revloom.operators.filters import filter_attributed
from revloom.skew.joins import HotKeys
from revloom.sources.scratch import Snapshot

VERTEX_COLUMNS = ("contributor", "aid")


def build_edit_edges(revisions: DataFrame) -> DataFrame:
    """Return one row per distinct (``contributor``, ``aid``) pair."""
    return filter_attributed(revisions).select("contributor", "aid").distinct()


def build_weighted_edges(revisions: DataFrame) -> DataFrame:
    """Return edit edges with a distinct revision count (``weight``) and latest time (``last_ts``)."""
    return (
        filter_attributed(revisions)
        .groupBy("contributor", "aid")
        .agg(count_distinct("rid").alias("weight"), F.max("ts").alias("last_ts"))
    )


def build_repeat_editor_edges(revisions: DataFrame) -> DataFrame:
    """Return edit edges where the contributor made at least two revisions of the article."""
    return (
        filter_attributed(revisions)
        .groupBy("contributor", "aid")
        .agg((F.min("rid") < F.max("rid")).alias("came_back"))
        .filter("came_back")
        .drop("came_back")
    )


def build_edge_lookups(
    links: Snapshot, stack: ExitStack
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return a vertex-to-edges lookup per vertex column that avoids reshuffling the edges."""
    hot_keys = {
        side: HotKeys(links.rows, [side], links.n_rows) for side in VERTEX_COLUMNS
    }
    return {
        side: stack.enter_context(hot_keys[side].pinned(links.rows))
        for side in VERTEX_COLUMNS
    }
