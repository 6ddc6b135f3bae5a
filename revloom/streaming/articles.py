"""Streaming jobs that detect articles with high edit activity."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, timestamp_seconds

from revloom.functions.expressions import null_to_zero
from revloom.functions.instants import HOUR, period_index
from revloom.sources.feed import filter_valid_deliveries
from revloom.sources.scratch import snapshot
from revloom.sources.store import Commit, Store, Table
from revloom.streaming.distinct import emit_first_occurrences
from revloom.streaming.job import LiveJob

HOT_WINDOWS = Table(
    "hot_windows",
    "aid bigint, window_start timestamp, window_end timestamp, n_revisions bigint, "
    "n_contributors bigint",
    key=("aid", "window_start"),
)
STORED_EDITS = Table("stored_edits", "aid bigint, rid bigint, contributor string")
STORED_COUNTS = Table(
    "stored_counts", "aid bigint, n_stored bigint, n_stored_contributors bigint"
)
PROMOTED_ARTICLES = Table(
    "lifted_articles",
    "aid bigint, n_stored bigint, n_revisions bigint, n_contributors bigint",
    key=("aid",),
    sort_by="aid",
)
ALERTS = Table("alerts", "aid bigint, n_revisions bigint, n_contributors bigint")


def flag_hot_articles(
    job: LiveJob,
    feed: DataFrame,
    min_revisions: int = 5,
    length: int = HOUR,
    slide: int = HOUR // 4,
) -> None:
    """Maintain ``HOT_WINDOWS``: each article's sliding windows that reach ``min_revisions``.

    ``length`` and ``slide`` are in seconds. Deliveries are deduplicated within the time steps that
    make up every window, which also distributes them across the cluster before the window fan-out.
    """
    step = math.gcd(length, slide)
    step_start = timestamp_seconds(period_index("ts", step) * step)
    first_occurrences = _emit_article_first_occurrences(
        filter_valid_deliveries(feed).withColumn("step", step_start), "step"
    )
    window = F.window("step", f"{length} seconds", f"{slide} seconds").alias("window")
    windowed = first_occurrences.select("*", window).selectExpr(
        "aid",
        "window.start AS window_start",
        "window.end AS window_end",
        "rid",
        "contributor",
    )
    counts = (
        windowed.dropDuplicates()
        .groupBy("aid", "window_start", "window_end")
        .agg(*_build_count_aggregates())
    )
    job.keep_current(HOT_WINDOWS, counts.filter(col("n_revisions") >= min_revisions))


def alert_active_articles(
    job: LiveJob,
    feed: DataFrame,
    history: DataFrame,
    min_revisions: int = 100,
    min_contributors: int = 10,
) -> None:
    """Append one row to ``ALERTS`` when the feed first makes an article meet both thresholds.

    The flat revisions in ``history`` bootstrap the streaming state in the first batch and are never
    read again. Later batches only look up their own revision IDs and contributors in that state.
    """
    store = job.store
    baseline_columns = {"n_stored": "rid", "n_stored_contributors": "contributor"}
    distinct_counts = [
        count_distinct(column).alias(name) for name, column in baseline_columns.items()
    ]
    store.create(STORED_EDITS, history)
    store.create(
        STORED_COUNTS, store.read(STORED_EDITS).groupBy("aid").agg(*distinct_counts)
    )

    def is_active(revision_count_column: str, contributor_count_column: str) -> Column:
        return (col(revision_count_column) >= min_revisions) & (
            col(contributor_count_column) >= min_contributors
        )

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        promoted = snapshot(batch, "lifted")
        if promoted.n_rows:
            existing = store.read_near(PROMOTED_ARTICLES, promoted.rows)
            commit.append(ALERTS, promoted.rows.join(existing, "aid", "left_anti"))
            commit.upsert(PROMOTED_ARTICLES, promoted.rows)

    deliveries = filter_valid_deliveries(feed).select(STORED_EDITS.columns())
    totals = (
        _emit_article_first_occurrences(
            deliveries.unionByName(store.replay(STORED_EDITS))
        )
        .unionByName(store.replay(STORED_COUNTS), allowMissingColumns=True)
        .groupBy("aid")
        .agg(
            *_build_count_aggregates(),
            *(null_to_zero(F.max(name)).alias(name) for name in baseline_columns),
        )
    )
    is_promoted = is_active("n_revisions", "n_contributors") & ~is_active(
        *baseline_columns
    )
    job.run(ALERTS.name, totals.filter(is_promoted), write_batch)


def read_promoted_articles(store: Store) -> DataFrame:
    """Read the articles that triggered an alert, with their current counts."""
    return store.read(PROMOTED_ARTICLES)


def _emit_article_first_occurrences(edits: DataFrame, *keys: str) -> DataFrame:
    value_columns = {name: col(name) for name in ("rid", "contributor")}
    return emit_first_occurrences(edits, ["aid", *keys], **value_columns)


def _build_count_aggregates() -> list[Column]:
    return [
        count("rid").alias("n_revisions"),
        count("contributor").alias("n_contributors"),
    ]
