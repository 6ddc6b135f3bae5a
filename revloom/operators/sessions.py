"""Sessionization of each contributor's revisions by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, posexplode, when

from revloom.functions.instants import HOUR, MICROS_PER_SECOND, micros_between
from revloom.operators.filters import filter_attributed
from revloom.skew.windows import SlicedWindow, lag, running_sum


def build_edit_sessions(revisions: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Return one row per session, with its time range and distinct revision and article counts.

    A gap of more than ``max_gap`` seconds ends a session. Hidden contributors are excluded.
    """
    return sessionize(
        filter_attributed(revisions), max_gap, n_revisions="rid", n_articles="aid"
    )


def sessionize(edits: DataFrame, max_gap: int, **id_cols: str) -> DataFrame:
    """Group edits into sessions, numbered from 1 per contributor, with distinct id counts."""
    sort_cols = ["ts", *id_cols.values()]
    is_same_session = micros_between("previous_ts", "ts") <= max_gap * MICROS_PER_SECOND
    session_no = running_sum(when(is_same_session, 0).otherwise(1))

    def compute_sessions(df: DataFrame, window: SlicedWindow) -> DataFrame:
        timeline = window.sliced(df.distinct() if window.crowded else df)
        timeline = window.extend(timeline, previous_ts=lag("ts"))
        timeline = window.extend(timeline, session_no=session_no)
        return aggregate_edit_stats(timeline, ["contributor", "session_no"], **id_cols)

    projected = edits.select("contributor", *sort_cols)
    return SlicedWindow(projected, ["contributor"], sort_cols).apply(
        projected, compute_sessions
    )


def aggregate_edit_stats(
    edits: DataFrame, keys: Sequence[str], **id_cols: str
) -> DataFrame:
    """Compute ``first_ts``, ``last_ts`` and distinct counts of integer columns for each group."""
    # Unpivoting the ids preserves the partitioning, which multiple distinct counts would discard.
    ids = posexplode(array(*id_cols.values())).alias("kind", "id")
    counts = [
        count_if(col("kind") == index).alias(name) for index, name in enumerate(id_cols)
    ]
    return (
        edits.select(*keys, "ts", ids)
        .groupBy(*keys, "kind", "id")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .groupBy(*keys)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *counts
        )
    )
