"""Merge and count refresh results are independent of batch order, batching and interruptions."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from revloom.functions.instants import in_year
from revloom.plans import merges, summaries
from revloom.queries import updates
from revloom.queries.sql_parts import EXPORTED_RECORDS, parsed_sql
from revloom.sources.feed import INVALID_DELIVERIES
from revloom.sources.tables import read_articles, read_revisions, read_table
from tests.support import (
    assert_matches_sql,
    to_row_multiset,
    get_physical_plan,
    rows,
    stop_at_commit,
)


def split_out_of_order_batches(df, column):
    """Hash-partition the rows into three out-of-order batches, then replay the first batch."""
    return [
        df.filter(pmod(F.hash(column), lit(3)) == bucket) for bucket in (2, 0, 1, 2)
    ]


def test_merge_exports_handles_interruption_and_replay(spark, odd_dir, store):
    merges.init_merged_articles(read_articles(spark, odd_dir), store)
    files_df = read_table(spark, odd_dir, "export_files")
    initial_rows = to_row_multiset(store.read(merges.MERGED_ARTICLES))
    with stop_at_commit():
        merges.merge_exports(files_df, store)
    assert to_row_multiset(store.read(merges.MERGED_ARTICLES)) == initial_rows

    for batch_df in split_out_of_order_batches(files_df, "file_id"):
        merged_df = merges.merge_exports(batch_df, store).drop("received_at", "piece")
    assert "Join" not in get_physical_plan(merged_df)
    assert_matches_sql(merged_df, odd_dir, updates.MERGE_EXPORTS_INTO_ARTICLES_SQL)
    rejected_sql = f"""SELECT file_id, page_xml FROM {parsed_sql(EXPORTED_RECORDS)}
        WHERE status LIKE 'bad%' OR (status = 'ok' AND aid = -1)"""
    rejected_df = store.read(merges.REJECTED_PAGES).select("file_id", "page_xml")
    assert_matches_sql(rejected_df, odd_dir, rejected_sql)


def test_merge_feed_handles_interruption_and_replay(spark, odd_dir, store):
    merges.init_merged_revisions(read_revisions(spark, odd_dir), store)
    feed_df = read_table(spark, odd_dir, "revision_feed")
    initial_df = store.read(merges.MERGED_REVISIONS)
    with stop_at_commit():
        merges.merge_feed(feed_df, store)
    assert to_row_multiset(store.read(merges.MERGED_REVISIONS)) == to_row_multiset(
        initial_df
    )

    corrections_df = feed_df.filter(in_year("ts", 2013)).join(
        initial_df, ["dump_no", "rid"], "left_semi"
    )
    other_years_df = initial_df.filter("year != 2013")
    single_year_df = corrections_df.join(
        other_years_df, ["dump_no", "rid"], "left_anti"
    )
    rewritten_files = set(initial_df.inputFiles()) - set(
        merges.merge_feed(single_year_df, store).inputFiles()
    )
    assert rewritten_files and all("year=2013" in path for path in rewritten_files)
    for batch_df in split_out_of_order_batches(feed_df, "delivery_id"):
        merged_df = merges.merge_feed(batch_df, store)
    assert "Join" not in get_physical_plan(merged_df)
    assert_matches_sql(merged_df, odd_dir, updates.MERGE_FEED_INTO_REVISIONS_SQL)
    invalid_sql = "FROM revision_feed WHERE rid IS NULL OR ts IS NULL"
    assert_matches_sql(store.read(INVALID_DELIVERIES), odd_dir, invalid_sql)


def test_refresh_year_counts_handles_interruption_and_replay(spark, odd_dir, store):
    history_df = read_revisions(spark, odd_dir)
    feed_df = read_table(spark, odd_dir, "revision_feed")
    summaries.init_year_counts(history_df, store)
    batches = split_out_of_order_batches(feed_df, "delivery_id")
    with stop_at_commit(2):
        summaries.refresh_year_counts(batches[0], store, increments=2)
    assert summaries.read_year_counts(store).filter("n_added > 0").count() > 0

    for batch_df in batches:
        counts_df = summaries.refresh_year_counts(batch_df, store)
    assert_matches_sql(counts_df, odd_dir, updates.REFRESH_YEAR_COUNTS_SQL)


def test_compares_years_split_across_multiple_maps(spark, store):
    revisions_df = spark.range(240_000).selectExpr(
        "concat('user', if(id < 120000, id, id - 100000)) AS contributor",
        "make_timestamp(if(id < 120000, 2013, 2014), 6, 1, 0, 0, 0) AS ts",
    )
    summaries.store_year_maps(revisions_df, store)
    assert store.read(summaries.YEAR_MAPS).count() == 4
    comparison_df = summaries.compare_year_maps(
        store, keys_year=2014, entries_year=2013
    )
    group_counts = set(rows(comparison_df.groupBy("in_keys", "n_revisions").count()))
    assert group_counts == {
        (False, 1, 20_000),
        (True, 1, 100_000),
        (True, None, 20_000),
    }
