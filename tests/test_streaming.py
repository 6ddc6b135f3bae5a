"""Live jobs give their batch result whatever the batches, across a crash and a restart."""

import os
import random
import time
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from revloom.plans import summaries
from revloom.queries import live
from revloom.queries.sql_parts import VALID_DELIVERIES, utc_sql
from revloom.session import STREAMING_SETTINGS, build_streaming_session
from revloom.sources.dumps import BAD_RECORDS, read_page_stream
from revloom.sources.feed import INVALID_DELIVERIES, read_feed_stream
from revloom.sources.store import Store
from revloom.sources.tables import read_revisions, read_table
from revloom.streaming import articles, contributors, ingest, sessions, totals
from revloom.streaming.job import LiveJob
from tests import made_up
from tests.support import (
    assert_matches_sql,
    parse_utc,
    to_row_multiset,
    measured_work,
    get_physical_plan,
    rows,
    setting,
    stop_at_commit,
)

LATE_REVISIONS_SQL = f"""
SELECT rid, ts, min(arrived_at) AS arrived_at FROM {VALID_DELIVERIES} GROUP BY rid, ts, day
HAVING {utc_sql("min(arrived_at)")} >= day + INTERVAL 25 HOUR"""

EXPECTED_TABLES = {
    ingest.deduplicate_feed: {
        ingest.UNIQUE_REVISIONS: live.STREAM_UNIQUE_REVISIONS_SQL,
        INVALID_DELIVERIES: "FROM revision_feed WHERE rid IS NULL OR ts IS NULL",
    },
    totals.track_year_totals: {totals.YEAR_TOTALS: live.STREAM_YEAR_TOTALS_SQL},
    totals.close_days: {
        totals.DAILY_COUNTS: live.STREAM_DAILY_CLOSE_SQL,
        totals.LATE_REVISIONS: LATE_REVISIONS_SQL,
    },
    contributors.rank_contributors: {
        contributors.RANKING: live.STREAM_TOP_CONTRIBUTORS_SQL
    },
    contributors.detect_common_contributors: {
        contributors.COMMON_CONTRIBUTORS: live.STREAM_COMMON_CONTRIBUTORS_SQL
    },
    sessions.build_sessions: {sessions.SESSIONS: live.STREAM_EDIT_SESSIONS_SQL},
    articles.flag_hot_articles: {articles.HOT_WINDOWS: live.STREAM_HOT_ARTICLES_SQL},
}


class FeedHarness:
    """A folder that deliveries are dropped into, and a job that is run on it again and again."""

    def __init__(self, spark, folder, start):
        self.session = build_streaming_session(spark)
        self.start = start
        self.inbox = folder / "inbox"
        self.store = Store(spark, str(folder / "store"))
        self.inbox.mkdir()

    def deliver(self, table):
        draft = self.inbox / ".draft"
        pq.write_table(table, draft)
        draft.rename(self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")

    def run(self, interval=None):
        job = LiveJob(Store(self.session, self.store.path), interval)
        self.start(
            job, read_feed_stream(self.session, str(self.inbox), files_per_batch=1)
        )
        return job


def run_with_injected_faults(spark, data_dir, folder, start) -> Store:
    """Shuffle the feed into three batches, die in the second, and deliver the first once more."""
    deliveries = pq.read_table(f"{data_dir}/revision_feed.parquet")
    order = random.Random(4).sample(range(deliveries.num_rows), deliveries.num_rows)
    first, second, third = (order[part::3] for part in range(3))
    feed = FeedHarness(spark, folder, start)
    feed.deliver(deliveries.take(first))
    feed.run().wait()
    feed.deliver(deliveries.take(second))
    with stop_at_commit():
        feed.run().wait()
    feed.deliver(deliveries.take(third + first))
    feed.run().wait()
    return feed.store


@pytest.mark.parametrize("start", EXPECTED_TABLES, ids=lambda start: start.__name__)
def test_tables_do_not_depend_on_batches_or_stops(spark, odd_dir, tmp_path, start):
    store = run_with_injected_faults(spark, odd_dir, tmp_path, start)
    for table, sql in EXPECTED_TABLES[start].items():
        assert_matches_sql(store.read(table), odd_dir, sql)


def test_each_lifted_article_gets_one_alert(spark, odd_dir, tmp_path):
    def start(job, feed):
        articles.alert_active_articles(
            job, feed, read_revisions(feed.sparkSession, odd_dir)
        )

    store = run_with_injected_faults(spark, odd_dir, tmp_path, start)
    lifted = articles.read_promoted_articles(store)
    assert_matches_sql(lifted, odd_dir, live.STREAM_ACTIVE_ARTICLES_SQL)
    assert to_row_multiset(
        store.read(articles.ALERTS).select("aid")
    ) == to_row_multiset(lifted.select("aid"))


def test_a_running_job_joins_two_sessions_when_a_late_revision_bridges_them(
    spark, tmp_path
):
    def clock(hour):
        return parse_utc(f"2017-01-01T{hour:02}:00:00")

    def deliver_and_expect(hours, expected):
        edits = [
            {"rid": hour, "contributor": "ann", "ts": clock(hour)} for hour in hours
        ]
        version = feed.store.manifest().version
        deadline = time.monotonic() + 120
        feed.deliver(made_up.create_arrow_table("revision_feed", edits))
        while feed.store.manifest().version == version and time.monotonic() < deadline:
            time.sleep(0.1)
        found = sorted(rows(feed.store.read(sessions.SESSIONS)))
        assert found == [
            ("ann", clock(first), clock(last), n) for first, last, n in expected
        ]

    feed = FeedHarness(spark, tmp_path, sessions.build_sessions)
    job = feed.run(interval="100 milliseconds")
    try:
        deliver_and_expect([1, 3, 4, 6], [(1, 1, 1), (3, 4, 2), (6, 6, 1)])
        deliver_and_expect([2], [(1, 4, 4), (6, 6, 1)])
    finally:
        job.stop()


def test_export_files_are_taken_in_exactly_once(spark, store, tmp_path):
    def run():
        job = LiveJob(store)
        ingest.ingest_exports(
            job, read_page_stream(spark, str(tmp_path / "inbox"), files_per_batch=1)
        )
        job.wait()

    made_up.write_file(tmp_path / "inbox/dump_1_file_10.xml", made_up.FIRST_DUMP)
    made_up.write_file(tmp_path / "inbox/dump_2_file_11.xml", made_up.MALFORMED_DUMP)
    with stop_at_commit(2):
        run()
    run()
    long_ago = made_up.write_file(
        tmp_path / "inbox/old/dump_1_file_3.xml", made_up.FIRST_DUMP
    )
    os.utime(long_ago, (1e9, 1e9))
    run()
    per_file = (
        store.read(ingest.EXPORTED_REVISIONS).groupBy("file_id", "dump_no").count()
    )
    assert sorted(rows(per_file)) == [(3, 1, 7), (10, 1, 7), (11, 2, 1)]
    assert rows(store.read(BAD_RECORDS).select("dump_no", "status")) == [
        (2, "bad_timestamp")
    ]


def test_files_with_other_names_are_attributed_or_quarantined(
    spark, store, tmp_path, caplog
):
    made_up.write_file(tmp_path / "inbox/2/pages-history7.xml", made_up.SECOND_DUMP)
    made_up.write_file(tmp_path / "inbox/stray.xml", made_up.SECOND_DUMP)
    job = LiveJob(store)
    records = read_page_stream(spark, str(tmp_path / "inbox"))
    ingest.ingest_exports(job, records, name_pattern=r"/(\d+)/pages-history(\d+)")
    job.wait()
    files = (
        store.read(ingest.EXPORTED_REVISIONS)
        .groupBy("dump_no", "file_id", "file_name")
        .count()
    )
    assert rows(files) == [(2, 7, f"file:{tmp_path}/inbox/2/pages-history7.xml", 4)]
    set_aside = (
        store.read(BAD_RECORDS).filter("status = 'bad_file_name'").select("page_xml")
    )
    assert "".join(xml for (xml,) in rows(set_aside)) == made_up.SECOND_DUMP + "</page>"
    assert "stray.xml" in caplog.text


def create_steady_deliveries(spark, first, last):
    """One revision a minute. A third are by a bot that never pauses, and on a single page."""
    return spark.range(first, last).selectExpr(
        "id AS delivery_id",
        "timestamp_seconds(60 * id) AS arrived_at",
        "1 AS dump_no",
        "if(id % 3 = 0, 0, id div 5) AS aid",
        "'' AS title",
        "id AS rid",
        "if(id % 3 = 0, 'Bot', concat('user', id div 2)) AS contributor",
        "timestamp_seconds(60 * id) AS ts",
    )


def create_batch_with_late_duplicate(spark, n_earlier):
    """Nine new deliveries, and one from long ago once more."""
    new = create_steady_deliveries(spark, n_earlier, n_earlier + 9)
    return new.union(create_steady_deliveries(spark, 7, 8)).toArrow()


@pytest.mark.parametrize(
    "start",
    [
        articles.alert_active_articles,
        sessions.build_sessions,
        contributors.rank_contributors,
    ],
    ids=lambda start: start.__name__,
)
def test_a_small_batch_reads_no_more_when_the_history_is_ten_times_as_long(
    spark, tmp_path, start
):
    def rows_read(n_earlier):
        history = create_steady_deliveries(spark, 0, n_earlier)
        folder = tmp_path / str(n_earlier)
        more = [history] if start is articles.alert_active_articles else []
        folder.mkdir()
        feed = FeedHarness(spark, folder, lambda job, stream: start(job, stream, *more))
        feed.deliver(history.toArrow())
        feed.run().wait()
        feed.deliver(create_batch_with_late_duplicate(spark, n_earlier))
        with measured_work(spark) as work:
            feed.run().wait()
        return work.rows_read

    assert rows_read(200_000) <= 2 * rows_read(20_000) < 40_000


def test_a_small_refresh_reads_no_more_when_the_history_is_ten_times_as_long(
    spark, tmp_path
):
    def rows_read(n_earlier):
        store = Store(spark, str(tmp_path / str(n_earlier)))
        summaries.init_year_counts(create_steady_deliveries(spark, 0, n_earlier), store)
        feed = spark.createDataFrame(create_batch_with_late_duplicate(spark, n_earlier))
        with measured_work(spark) as work:
            counts = summaries.refresh_year_counts(feed, store)
        assert rows(counts.groupBy().sum("n_added")) == [(9,)]
        return work.rows_read

    assert rows_read(200_000) <= 2 * rows_read(20_000) < 20_000


@pytest.mark.parametrize("start", [ingest.deduplicate_feed, totals.close_days])
def test_a_job_with_two_tables_is_one_stream_with_one_commit(
    spark, odd_dir, tmp_path, start
):
    feed = FeedHarness(spark, tmp_path, start)
    feed.deliver(pq.read_table(f"{odd_dir}/revision_feed.parquet"))
    feed.run().wait()
    manifest = feed.store.manifest()
    assert (manifest.version, len(manifest.batches), len(manifest.tables)) == (1, 1, 2)


def test_deliveries_are_spread_before_they_are_multiplied_into_windows(spark, odd_dir):
    job = Mock()
    articles.flag_hot_articles(job, read_table(spark, odd_dir, "revision_feed"))
    top_down = get_physical_plan(job.keep_current.call_args.args[1])
    below_windows = top_down[top_down.index("Expand") : top_down.index("MapInArrow")]
    assert "Exchange" in below_windows


def test_a_streaming_session_keeps_the_callers_settings_and_changes_none(spark):
    chosen, *others = STREAMING_SETTINGS
    with setting(spark, chosen, "mine"), setting(
        spark, "spark.sql.shuffle.partitions", "3"
    ):
        session = build_streaming_session(spark)
    assert session.conf.get(chosen) == "mine"
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    for name in others:
        assert (
            session.conf.get(name)
            == STREAMING_SETTINGS[name]
            != spark.conf.get(name, None)
        )
