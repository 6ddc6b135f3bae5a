"""Queries that run a streaming job over all available feed data and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revloom.queries.common import create_store
from revloom.queries.sql_parts import (
    REVISION_ROWS,
    VALID_DELIVERIES,
    sessions_sql,
    utc_sql,
)
from revloom.session import build_streaming_session
from revloom.sources.feed import read_feed_stream
from revloom.sources.store import Store
from revloom.sources.tables import read_revisions
from revloom.streaming import articles, contributors, ingest, sessions, totals
from revloom.streaming.job import LiveJob


def stream_unique_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed by revision id."""
    return _run_available_now(spark, data_dir, ingest.deduplicate_feed).read(
        ingest.UNIQUE_REVISIONS
    )


STREAM_UNIQUE_REVISIONS_SQL = f"""
SELECT rid, delivery_id, dump_no, aid, title, contributor, ts FROM {VALID_DELIVERIES}
QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY rid)"""


def stream_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct revisions and contributors per dump and year."""
    return _run_available_now(spark, data_dir, totals.track_year_totals).read(
        totals.YEAR_TOTALS
    )


STREAM_YEAR_TOTALS_SQL = f"""
SELECT dump_no, year, count(DISTINCT rid) AS n_revisions,
    count(DISTINCT contributor) AS n_contributors
FROM {VALID_DELIVERIES} GROUP BY dump_no, year"""


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's on-time and late-arriving revisions relative to the daily cutoff."""
    return _run_available_now(spark, data_dir, totals.close_days).read(
        totals.DAILY_COUNTS
    )


STREAM_DAILY_CLOSE_SQL = f"""
SELECT day, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late
FROM (SELECT day, {utc_sql("min(arrived_at)")} >= day + INTERVAL 25 HOUR AS late
      FROM {VALID_DELIVERIES} GROUP BY rid, ts, day)
GROUP BY day"""


def stream_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributors by revision count, applying attribution corrections."""
    return _run_available_now(spark, data_dir, contributors.rank_contributors).read(
        contributors.RANKING
    )


STREAM_TOP_CONTRIBUTORS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, contributor))::INT AS place, contributor,
    count(*) AS n_revisions
FROM (SELECT arg_max(contributor, delivery_id) AS contributor FROM {VALID_DELIVERIES} GROUP BY rid)
GROUP BY contributor QUALIFY place <= 3"""


def stream_common_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributors present in both dumps and when each match was detected."""
    store = _run_available_now(spark, data_dir, contributors.detect_common_contributors)
    return store.read(contributors.COMMON_CONTRIBUTORS)


STREAM_COMMON_CONTRIBUTORS_SQL = f"""
WITH firsts AS (
    SELECT dump_no, contributor, min(ts) AS ts, min(arrived_at) AS arrived_at
    FROM {VALID_DELIVERIES} GROUP BY ALL)
SELECT contributor, l.ts AS left_first_ts, r.ts AS right_first_ts,
    greatest(l.arrived_at, r.arrived_at) AS detected_at
FROM firsts l JOIN firsts r USING (contributor) WHERE l.dump_no = 1 AND r.dump_no = 2"""


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each contributor's edits, merging sessions that a late revision connects."""
    return _run_available_now(spark, data_dir, sessions.build_sessions).read(
        sessions.SESSIONS
    )


STREAM_EDIT_SESSIONS_SQL = f"""
SELECT contributor, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT rid) AS n_revisions
FROM {sessions_sql(VALID_DELIVERIES)} WHERE contributor <> '' GROUP BY contributor, session_no"""


def stream_hot_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour sliding windows in which an article received at least five revisions."""
    return _run_available_now(spark, data_dir, articles.flag_hot_articles).read(
        articles.HOT_WINDOWS
    )


STREAM_HOT_ARTICLES_SQL = f"""
SELECT aid, to_timestamp(quarter * 900) AS window_start,
    to_timestamp(quarter * 900 + 3600) AS window_end,
    count(DISTINCT rid) AS n_revisions, count(DISTINCT contributor) AS n_contributors
FROM (SELECT *, floor(epoch(ts) / 900) - unnest([0, 1, 2, 3]) AS quarter FROM {VALID_DELIVERIES})
GROUP BY aid, quarter HAVING n_revisions >= 5"""


def stream_active_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that reach 100 revisions and 10 contributors only once the feed is added."""

    def start_job(job: LiveJob, feed_df: DataFrame) -> None:
        articles.alert_active_articles(
            job, feed_df, read_revisions(feed_df.sparkSession, data_dir)
        )

    return articles.read_promoted_articles(
        _run_available_now(spark, data_dir, start_job)
    )


STREAM_ACTIVE_ARTICLES_SQL = f"""
SELECT aid, count(DISTINCT rid) FILTER (stored) AS n_stored, count(DISTINCT rid) AS n_revisions,
    count(DISTINCT contributor) AS n_contributors
FROM (SELECT aid, rid, contributor, true AS stored FROM {REVISION_ROWS}
      UNION ALL SELECT aid, rid, contributor, false FROM {VALID_DELIVERIES})
GROUP BY aid
HAVING n_revisions >= 100 AND n_contributors >= 10
    AND NOT (n_stored >= 100 AND count(DISTINCT contributor) FILTER (stored) >= 10)"""


def _run_available_now(
    spark: SparkSession, data_dir: str, start: Callable[[LiveJob, DataFrame], None]
) -> Store:
    store = create_store(spark, "live")
    session = build_streaming_session(spark)
    job = LiveJob(Store(session, store.path))
    # File streams need a directory or a glob. A glob matches a directory or a single-file table.
    start(job, read_feed_stream(session, f"{data_dir}/{{revision_feed.parquet}}"))
    job.wait()
    return store
