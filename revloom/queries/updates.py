"""Queries that write a table and then update it incrementally."""

from pyspark.sql import DataFrame, SparkSession

from revloom.plans import merges, summaries
from revloom.queries.common import create_store
from revloom.queries.sql_parts import (
    EXPORTED_RECORDS,
    REVISION_ROWS,
    VALID_DELIVERIES,
    flat_sql,
    parsed_sql,
)
from revloom.sources.tables import (
    ensure_min_parallelism,
    read_articles,
    read_revisions,
    read_table,
)

_LATEST_EXPORTS = f"""
    SELECT dump_no, aid, title, revisions, file_id
    FROM {parsed_sql(EXPORTED_RECORDS)} WHERE status = 'ok' AND aid <> -1
    QUALIFY 1 = row_number()
        OVER (PARTITION BY dump_no, aid ORDER BY received_at DESC, file_id DESC, piece DESC)"""


def merge_exports_into_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pages from the export files into the article table and return the result."""
    store = create_store(spark, "articles")
    merges.init_merged_articles(read_articles(spark, data_dir), store)
    exports_df = ensure_min_parallelism(read_table(spark, data_dir, "export_files"))
    return merges.merge_exports(exports_df, store).drop("received_at", "piece")


MERGE_EXPORTS_INTO_ARTICLES_SQL = f"""
WITH winners AS ({_LATEST_EXPORTS})
SELECT * FROM winners
UNION ALL
SELECT dump_no, aid, coalesce(title, ''),
    [{{rid: r.rid, contributor: coalesce(r.contributor, ''), ts: r.ts}} FOR r IN revisions], NULL
FROM articles ANTI JOIN winners USING (dump_no, aid)"""


def diff_stored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff exported and stored articles, reporting new articles, renames and revision changes."""
    exports_df = ensure_min_parallelism(read_table(spark, data_dir, "export_files"))
    return merges.diff_exports(exports_df, read_articles(spark, data_dir))


DIFF_STORED_ARTICLES_SQL = f"""
WITH winners AS MATERIALIZED ({_LATEST_EXPORTS}),
versions AS (
    SELECT dump_no, aid, rid,
        list_sort(list(DISTINCT (contributor, ts)) FILTER (file_id IS NOT NULL)) AS fresh,
        list_sort(list(DISTINCT (contributor, ts)) FILTER (file_id IS NULL)) AS held
    FROM {flat_sql("(FROM winners UNION ALL BY NAME FROM articles)")}
    WHERE rid <> -1 GROUP BY ALL),
titles AS (SELECT dump_no, aid, list(coalesce(title, '')) AS titles FROM articles GROUP BY ALL)
SELECT dump_no, aid, file_id, title, titles IS NULL AS is_new,
    coalesce(NOT list_contains(titles, title), false) AS renamed,
    count(rid) FILTER (held IS NULL) AS n_added, count(rid) FILTER (fresh IS NULL) AS n_removed,
    count(rid) FILTER (fresh <> held) AS n_altered, count(rid) FILTER (fresh = held) AS n_same
FROM winners LEFT JOIN titles USING (dump_no, aid) LEFT JOIN versions USING (dump_no, aid)
GROUP BY ALL"""


def merge_feed_into_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected feed revisions into the revision table and return the result."""
    store = create_store(spark, "revisions")
    merges.init_merged_revisions(read_revisions(spark, data_dir), store)
    return merges.merge_feed(read_table(spark, data_dir, "revision_feed"), store)


MERGE_FEED_INTO_REVISIONS_SQL = f"""
WITH winners AS (
    SELECT dump_no, rid, aid, title, contributor, ts, year, delivery_id FROM {VALID_DELIVERIES}
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY dump_no, rid))
SELECT * FROM winners
UNION ALL
SELECT dump_no, rid, aid, title, contributor, ts, year, NULL
FROM {REVISION_ROWS} ANTI JOIN winners USING (dump_no, rid)"""


def refresh_year_counts(
    spark: SparkSession, data_dir: str, increments: int = 3
) -> DataFrame:
    """Incrementally update the revision counts per year and contributor from the feed."""
    store = create_store(spark, "counts")
    summaries.init_year_counts(read_revisions(spark, data_dir), store)
    feed_df = read_table(spark, data_dir, "revision_feed")
    return summaries.refresh_year_counts(feed_df, store, increments)


REFRESH_YEAR_COUNTS_SQL = f"""
SELECT year, contributor, count(*) FILTER (stored) AS n_stored,
    count(*) FILTER (NOT stored) AS n_added, count(*) AS n_revisions
FROM (SELECT year, contributor, true AS stored FROM {REVISION_ROWS}
      UNION ALL
      SELECT year, contributor, false FROM {VALID_DELIVERIES} ANTI JOIN revisions USING (rid)
      QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY rid))
GROUP BY year, contributor"""
