"""Streaming jobs that track contributor activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from revloom.operators.deliveries import (
    explode_new_and_old_values,
    get_latest_versions,
    filter_upserts,
    update_counts,
)
from revloom.operators.ranking import top_k
from revloom.sources.feed import filter_valid_deliveries
from revloom.sources.scratch import snapshot
from revloom.sources.store import Commit, Table
from revloom.streaming.job import LiveJob

COMMON_CONTRIBUTORS = Table(
    "common_contributors",
    "contributor string, left_first_ts timestamp, right_first_ts timestamp, detected_at timestamp",
    key=("contributor",),
)
ATTRIBUTIONS = Table(
    "credits",
    "rid bigint, delivery_id bigint, contributor string",
    key=("rid",),
    sort_by="rid",
)
ATTRIBUTION_COUNTS = Table(
    "credit_counts",
    "contributor string, n_revisions bigint",
    key=("contributor",),
    sort_by="contributor",
)
RANKING = Table("ranking", "place int, contributor string, n_revisions bigint")


def detect_common_contributors(
    job: LiveJob, feed: DataFrame, left_dump: int = 1, right_dump: int = 2
) -> None:
    """Maintain ``COMMON_CONTRIBUTORS``: contributors in both dumps, with first-seen timestamps."""

    def min_for_dump(column: str, dump_no: int) -> Column:
        return F.min(when(col("dump_no") == dump_no, col(column)))

    detected_at = greatest(
        min_for_dump("arrived_at", left_dump), min_for_dump("arrived_at", right_dump)
    )
    first_seen = (
        filter_valid_deliveries(feed)
        .groupBy("contributor")
        .agg(
            min_for_dump("ts", left_dump).alias("left_first_ts"),
            min_for_dump("ts", right_dump).alias("right_first_ts"),
            detected_at.alias("detected_at"),
        )
    )
    job.keep_current(COMMON_CONTRIBUTORS, first_seen.dropna())


def rank_contributors(job: LiveJob, feed: DataFrame, k: int = 3) -> None:
    """Write the top ``k`` contributors by revision count to ``RANKING`` after every batch.

    A revision is attributed to the contributor in its latest delivery. ``ATTRIBUTIONS`` stores that
    mapping, so a correction can decrement the old contributor's count and increment the new one's.
    """

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        version_columns = ["delivery_id"]
        latest = snapshot(
            get_latest_versions(batch, ATTRIBUTIONS.key, version_columns), "deliveries"
        ).rows
        existing = job.store.read_near(ATTRIBUTIONS, latest)
        upserts = snapshot(
            filter_upserts(latest, existing, ATTRIBUTIONS.key, version_columns),
            "credits",
        ).rows
        counts = job.store.read_near(
            ATTRIBUTION_COUNTS, upserts, explode_new_and_old_values("contributor")
        )
        changed_counts = snapshot(
            update_counts(counts, upserts, ["contributor"], "n_revisions"), "counts"
        ).rows
        commit.upsert(ATTRIBUTIONS, upserts)
        commit.upsert(
            ATTRIBUTION_COUNTS, changed_counts, deleted=col("n_revisions") == 0
        )
        candidates = _get_top_k_candidates(commit, changed_counts, k)
        commit.replace(RANKING, top_k(candidates, k, "n_revisions", ["contributor"]))

    deliveries = filter_valid_deliveries(feed).select(
        "rid", "delivery_id", "contributor"
    )
    job.run(RANKING.name, deliveries, write_batch)


def _get_top_k_candidates(
    commit: Commit, changed_counts: DataFrame, k: int
) -> DataFrame:
    """Return the contributors that could rank in the top ``k``.

    If ``k`` contributors are ranked and none of their counts decreased, only those in
    ``changed_counts`` can outrank them. Otherwise, all contributors are candidates.
    """
    previous_top_k = commit.read(RANKING).drop("place")
    updated = previous_top_k.join(
        changed_counts.withColumnRenamed("n_revisions", "n_now"), "contributor", "left"
    )
    if updated.filter("n_now IS NULL OR n_now >= n_revisions").count() < k:
        return commit.read(ATTRIBUTION_COUNTS)
    return updated.filter("n_now IS NULL").drop("n_now").unionByName(changed_counts)
