"""Incremental sessionization of contributor edits from the streaming feed.

A late revision can extend a session or merge two, however old they are. Spark's session windows
would either drop it or re-emit every session with each batch. Instead, a batch reopens only the
stored sessions close in time to its new edits and adds those edits to their counts. A session's
earlier edits are not reread, so long-running sessions, such as a bot's, add no extra cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
)

from revloom.functions.expressions import null_to_zero
from revloom.functions.instants import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
)
from revloom.operators.filters import filter_attributed
from revloom.skew.joins import salted_join
from revloom.sources.feed import filter_valid_deliveries
from revloom.sources.scratch import snapshot
from revloom.sources.store import Commit, Store, Table
from revloom.streaming.job import LiveJob

SESSIONS = Table(
    "sessions",
    "contributor string, first_ts timestamp, last_ts timestamp, n_revisions bigint",
    key=("contributor", "first_ts"),
    sort_by="last_ts",
)
SESSION_EDITS = Table(
    "session_edits", "contributor string, ts timestamp, rid bigint", sort_by="rid"
)
# The rare edits whose revision was also delivered with a different timestamp.
RETIMED_EDITS = Table("retimed_edits", SESSION_EDITS.ddl)

_REVISION_KEY = ["contributor", "rid"]


def build_sessions(job: LiveJob, feed: DataFrame, max_break: int = HOUR) -> None:
    """Maintain ``SESSIONS``; an inactivity gap longer than ``max_break`` seconds ends a session."""

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        edits = _record_new_edits(batch, job.store, commit)
        # The period length equals the session gap, so a period's edits belong to one session.
        periods = edits.groupBy(
            "contributor", period_index("ts", max_break).alias("period")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n"),
        )
        reopened = snapshot(
            _read_nearby_sessions(periods, job.store, max_break), "reopened"
        ).rows
        existing = _with_duplicate_count(
            reopened, job.store.read(RETIMED_EDITS), max_break
        )
        existing = existing.withColumn("n", col("n_revisions") + col("surplus"))
        merged = _merge_partial_sessions(
            existing.unionByName(periods, allowMissingColumns=True), max_break
        )
        sessions = _with_duplicate_count(merged, commit.read(RETIMED_EDITS), max_break)

        # A reopened session whose key matches no merged session gets a null count and is deleted.
        n_revisions = F.max(col("n") - col("surplus")).alias("n_revisions")
        combined = sessions.unionByName(reopened, allowMissingColumns=True)
        changes = combined.groupBy(*SESSIONS.key).agg(
            F.max("last_ts").alias("last_ts"), n_revisions
        )
        commit.upsert(SESSIONS, changes, deleted=col("n_revisions").isNull())

    deliveries = filter_attributed(filter_valid_deliveries(feed)).select(
        "contributor", "ts", "rid"
    )
    job.run(SESSIONS.name, deliveries, write_batch)


def _record_new_edits(batch: DataFrame, store: Store, commit: Commit) -> DataFrame:
    """Store and return the edits not seen in any earlier batch."""
    incoming = snapshot(batch.distinct(), "edits").rows
    existing = store.read_near(SESSION_EDITS, incoming).join(
        incoming, _REVISION_KEY, "left_semi"
    )
    combined = incoming.unionByName(
        existing.withColumn("known", lit(True)), allowMissingColumns=True
    )
    edits = snapshot(
        combined.groupBy(incoming.columns).agg(F.max("known").alias("known")), "edits"
    )
    new_edits = edits.rows.filter("known IS NULL")
    commit.append(SESSION_EDITS, new_edits)

    duplicate_keys = edits.rows.groupBy(_REVISION_KEY).count().filter("count > 1")
    if not duplicate_keys.isEmpty():
        retimed_edits = salted_join(
            edits.rows, duplicate_keys, _REVISION_KEY, "left_semi", edits.n_rows
        )
        commit.append(RETIMED_EDITS, retimed_edits)
    return new_edits


def _read_nearby_sessions(
    periods: DataFrame, store: Store, max_break: int
) -> DataFrame:
    """Read the stored sessions that overlap one of their contributor's periods or an adjacent one."""

    def overlaps_range(first_period: int, last_period: int) -> Column:
        start, end = (
            timestamp_seconds(lit(n * max_break))
            for n in (first_period - 1, last_period + 2)
        )
        return (col("last_ts") >= start) & (col("first_ts") < end)

    period = col("period")
    affected_periods = periods.select(
        "contributor", _explode_periods(period - 1, period + 1)
    )
    candidates = store.read_near(SESSIONS, periods, period, overlaps_range)
    session_periods = candidates.select("*", _explode_spanned_periods(max_break))
    return (
        session_periods.join(affected_periods, ["contributor", "period"], "left_semi")
        .drop("period")
        .distinct()
    )


def _merge_partial_sessions(partial_sessions: DataFrame, max_break: int) -> DataFrame:
    """Merge partial sessions that are at most ``max_break`` seconds apart.

    Each contributor has at most two partial sessions per period.
    """
    window = Window.partitionBy("contributor").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        micros_between(previous_end, "first_ts") > max_break * MICROS_PER_SECOND
    )
    session_bounds = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    return (
        partial_sessions.withColumn("after_break", is_new_session)
        .withColumn("session_no", count_if("after_break").over(window))
        .groupBy("contributor", "session_no")
        .agg(*session_bounds, F.sum("n").alias("n"))
    )


def _with_duplicate_count(
    sessions: DataFrame, retimed_edits: DataFrame, max_break: int
) -> DataFrame:
    """Add a ``surplus`` column: each session's edit count minus its distinct revision count."""
    session_periods = sessions.select(
        *SESSIONS.key, _explode_spanned_periods(max_break)
    )
    duplicate_counts = (
        retimed_edits.withColumn("period", period_index("ts", max_break))
        .join(session_periods, ["contributor", "period"])
        .groupBy(*SESSIONS.key)
        .agg((count_distinct("rid", "ts") - count_distinct("rid")).alias("surplus"))
    )
    joined = sessions.join(duplicate_counts, list(SESSIONS.key), "left")
    return joined.withColumn("surplus", null_to_zero("surplus"))


def _explode_spanned_periods(max_break: int) -> Column:
    return _explode_periods(
        period_index("first_ts", max_break), period_index("last_ts", max_break)
    )


def _explode_periods(first_period: Column, last_period: Column) -> Column:
    return explode(sequence(first_period, last_period)).alias("period")
