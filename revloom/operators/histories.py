"""Article history metrics, computed from flat revisions with duplicates counted once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from revloom.functions.expressions import null_to_zero
from revloom.functions.instants import seconds_between, utc_date
from revloom.operators.filters import with_year
from revloom.skew.joins import HotKeys
from revloom.skew.windows import SlicedWindow, lag


def deduplicate_revisions(revisions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``aid`` and ``rid``, taking each column's maximum when duplicates conflict."""
    return revisions.groupBy("aid", "rid").agg(
        *(F.max(name).alias(name) for name in columns)
    )


def apply_timeline_window(
    revisions: DataFrame, compute: Callable[[DataFrame, SlicedWindow], DataFrame]
) -> DataFrame:
    """Apply ``compute(revisions, window)`` with a per-article window ordered by time, then id."""
    return SlicedWindow(revisions, ["aid"], ["ts", "rid"]).apply(revisions, compute)


def compute_edit_gaps(revisions: DataFrame) -> DataFrame:
    """Compute ``gap_seconds`` since the previous edit, omitting each article's first edit."""

    def compute_gaps(edits: DataFrame, window: SlicedWindow) -> DataFrame:
        return (
            window.with_columns(edits.distinct(), previous_ts=lag("ts"))
            .filter(col("previous_ts").isNotNull())
            .select(
                "aid",
                "rid",
                "ts",
                seconds_between("previous_ts", "ts").alias("gap_seconds"),
            )
        )

    return apply_timeline_window(revisions.select("aid", "rid", "ts"), compute_gaps)


def compute_byte_changes(revisions: DataFrame) -> DataFrame:
    """Compute each revision's size ``change`` from its parent; null if a needed size is unknown."""
    deduplicated = deduplicate_revisions(
        revisions, "contributor", "ts", "parent_rid", "text_bytes"
    )
    parents = deduplicated.select(
        "aid", col("rid").alias("base"), col("text_bytes").alias("before")
    )
    # Revisions without a parent join to themselves to avoid skew on a null join key.
    join_key = coalesce("parent_rid", "rid")
    hot_parents = HotKeys(revisions.withColumn("base", join_key), ["aid", "base"])
    joined = hot_parents.join(
        deduplicated.withColumn("base", join_key), parents, "left"
    )
    parent_bytes = when(col("parent_rid").isNull(), 0).otherwise(col("before"))
    change = col("text_bytes").cast("bigint") - parent_bytes
    return joined.select("aid", "rid", "contributor", "ts", change.alias("change"))


def sum_contributor_byte_changes(revisions: DataFrame) -> DataFrame:
    """Sum the bytes added and removed per contributor and year."""
    change = col("change")
    return (
        with_year(compute_byte_changes(revisions))
        .groupBy("year", "contributor")
        .agg(
            count("*").alias("n_revisions"),
            count_if(change.isNull()).alias("n_unknown"),
            F.sum(greatest(change, lit(0))).alias("bytes_added"),
            F.sum(greatest(-change, lit(0))).alias("bytes_removed"),
        )
    )


def build_year_end_snapshots(
    revisions: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return each article's latest revision and cumulative counts as of the end of each year."""
    hot_articles = HotKeys(revisions, ["aid"])
    return hot_articles.apply(
        revisions, lambda df: _forward_fill_yearly_states(df, first_year, last_year)
    )


def detect_edit_bursts(
    revisions: DataFrame,
    min_revisions: int = 10,
    min_contributors: int = 3,
    lookback_days: int = 30,
) -> DataFrame:
    """Find article-days that meet both thresholds and exceed the lookback period's edit total."""
    daily_activity = HotKeys(revisions, ["aid"]).apply(
        revisions, lambda df: _aggregate_daily_activity(df, lookback_days)
    )
    return daily_activity.filter(
        (col("n_revisions") >= min_revisions)
        & (col("n_contributors") >= min_contributors)
        & (col("n_revisions") > col("n_before"))
    )


def _forward_fill_yearly_states(
    revisions: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    deduplicated = with_year(deduplicate_revisions(revisions, "contributor", "ts"))
    contributor_years = (
        deduplicated.filter(col("year") <= last_year)
        .groupBy("aid", "contributor", "year")
        .agg(
            count("*").alias("n"),
            F.max(struct("ts", "rid", "contributor")).alias("last"),
        )
        .withColumn(
            "joined_in", F.min("year").over(Window.partitionBy("aid", "contributor"))
        )
    )
    article_years = contributor_years.groupBy("aid", "year").agg(
        F.sum("n").alias("n"),
        count_if(col("joined_in") == col("year")).alias("newcomers"),
        F.max("last").alias("last"),
    )
    cumulative_window = Window.partitionBy("aid").orderBy("year")
    states = article_years.withColumns(
        {
            "n_revisions": F.sum("n").over(cumulative_window),
            "n_contributors": F.sum("newcomers").over(cumulative_window),
            "since": greatest("year", lit(first_year)),
            "until": lead("year", default=last_year + 1).over(cumulative_window) - 1,
        }
    )
    return states.filter("since <= until").select(
        "aid",
        explode(sequence("since", "until")).alias("year"),
        "last.rid",
        "last.contributor",
        "last.ts",
        "n_revisions",
        "n_contributors",
    )


def _aggregate_daily_activity(revisions: DataFrame, lookback_days: int) -> DataFrame:
    daily_counts = (
        deduplicate_revisions(revisions, "contributor", "ts")
        .groupBy("aid", utc_date("ts").alias("day"))
        .agg(
            count("*").alias("n_revisions"),
            count_distinct("contributor").alias("n_contributors"),
        )
    )
    lookback_window = (
        Window.partitionBy("aid")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    return daily_counts.withColumn(
        "n_before", null_to_zero(F.sum("n_revisions").over(lookback_window))
    )
