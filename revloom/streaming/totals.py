"""Streaming revision counts per year and per day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, timestamp_seconds, when

from revloom.functions.instants import DAY, HOUR, period_index, utc_date
from revloom.operators.filters import with_year
from revloom.sources.feed import filter_valid_deliveries
from revloom.sources.scratch import snapshot
from revloom.sources.store import Commit, Table
from revloom.streaming.distinct import count_distinct_per_key, emit_first_occurrences
from revloom.streaming.job import LiveJob

YEAR_TOTALS = Table(
    "year_totals",
    "dump_no int, year int, n_revisions bigint, n_contributors bigint",
    key=("dump_no", "year"),
)
DAILY_COUNTS = Table(
    "daily_counts", "day date, n_on_time bigint, n_late bigint", key=("day",)
)
LATE_REVISIONS = Table(
    "late_revisions",
    "rid bigint, ts timestamp, arrived_at timestamp",
    key=("rid", "ts"),
)


def track_year_totals(job: LiveJob, feed: DataFrame) -> None:
    """Maintain ``YEAR_TOTALS``: distinct revision and contributor counts per dump and year."""
    totals = count_distinct_per_key(
        with_year(filter_valid_deliveries(feed)),
        YEAR_TOTALS.key,
        n_revisions=col("rid"),
        n_contributors=col("contributor"),
    )
    job.keep_current(YEAR_TOTALS, totals)


def close_days(job: LiveJob, feed: DataFrame, grace: int = HOUR) -> None:
    """Count each day's revisions in ``DAILY_COUNTS``, and record late ones in ``LATE_REVISIONS``.

    A day closes ``grace`` seconds after it ends. Lateness depends on a revision's earliest arrival
    time, not on processing time; if an earlier arrival is processed later, both tables are corrected.
    """

    def is_late(arrival_column: str) -> Column:
        return col(arrival_column) >= timestamp_seconds(
            (period_index("ts", DAY) + 1) * DAY + grace
        )

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        changes = snapshot(batch, "closings").rows
        daily_counts = changes.filter("rid IS NULL").withColumn(
            "n_late", expr("n_all - n_on_time")
        )
        commit.upsert(DAILY_COUNTS, daily_counts)
        commit.upsert(
            LATE_REVISIONS, changes.dropna(subset="rid"), deleted=~is_late("arrived_at")
        )

    revision_key = struct("rid", "ts")
    first_occurrences = emit_first_occurrences(
        filter_valid_deliveries(feed).withColumn("day", utc_date("ts")),
        ["day"],
        revision=revision_key,
        on_time=when(~is_late("arrived_at"), revision_key),
        arrival=struct("rid", "ts", "arrived_at"),
    )
    # Arrival rows are grouped by revision. Other rows have a null arrival, so they group by day only.
    aggregates = first_occurrences.groupBy("day", "arrival.rid", "arrival.ts").agg(
        count("revision").alias("n_all"),
        count("on_time").alias("n_on_time"),
        F.min("arrival.arrived_at").alias("arrived_at"),
        F.max("arrival.arrived_at").alias("last_arrived_at"),
    )
    is_daily_total_or_late = col("rid").isNull() | is_late("last_arrived_at")
    job.run(DAILY_COUNTS.name, aggregates.filter(is_daily_total_or_late), write_batch)
