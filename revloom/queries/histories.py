"""Queries on edit patterns and data quality in article histories."""

from pyspark.sql import DataFrame, SparkSession

from revloom.operators import chunks, histories, quality, reverts
from revloom.queries.sql_parts import REVISION_ROWS, UNIQUE_REVISIONS
from revloom.sources.tables import read_revisions


def repeated_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate revisions and report which fields conflict."""
    return quality.find_duplicate_revisions(read_revisions(spark, data_dir))


REPEATED_REVISIONS_SQL = f"""
SELECT rid, count(*) AS n_rows, count(DISTINCT dump_no) AS n_dumps,
    count(DISTINCT aid) AS n_articles, count(DISTINCT title) AS n_titles,
    count(DISTINCT contributor) AS n_contributors, count(DISTINCT ts) AS n_times
FROM {REVISION_ROWS} GROUP BY rid HAVING n_rows > 1"""


def audit_article_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles with out-of-order timestamps, missing parent revisions or forks."""
    return quality.audit_histories(read_revisions(spark, data_dir))


AUDIT_ARTICLE_HISTORIES_SQL = f"""
WITH listed AS (
    SELECT *, ts < lag(ts) OVER (PARTITION BY aid ORDER BY pos, rid) AS backward,
        count(*) OVER (PARTITION BY aid, parent_rid) AS n_siblings
    FROM {UNIQUE_REVISIONS})
SELECT r.aid, count(*) AS n_revisions, count(*) FILTER (r.backward) AS n_backward,
    count(r.parent_rid) FILTER (p.rid IS NULL) AS n_missing_parents,
    count(DISTINCT r.parent_rid) FILTER (r.n_siblings > 1) AS n_forks
FROM listed r LEFT JOIN listed p ON p.aid = r.aid AND p.rid = r.parent_rid
GROUP BY r.aid HAVING n_backward + n_missing_parents + n_forks > 0"""


def nest_revisions_in_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each page's revisions in source order into arrays of up to 500 to limit row size."""
    return chunks.nest_in_chunks(read_revisions(spark, data_dir))


NEST_REVISIONS_IN_CHUNKS_SQL = f"""
SELECT dump_no, aid, nth // 500 AS chunk_no,
    list(struct_pack(rid, contributor, ts) ORDER BY nth) AS revisions
FROM (SELECT *, row_number() OVER page - 1 AS nth FROM {REVISION_ROWS}
      WINDOW page AS (PARTITION BY dump_no, aid ORDER BY pos, rid, ts, contributor))
GROUP BY ALL"""


def contributor_byte_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bytes added and removed per contributor and year."""
    return histories.sum_contributor_byte_changes(read_revisions(spark, data_dir))


CONTRIBUTOR_BYTE_CHANGES_SQL = f"""
SELECT year, contributor, count(*) AS n_revisions, count(*) - count(change) AS n_unknown,
    coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS bytes_added,
    coalesce(-sum(change) FILTER (change < 0), 0)::BIGINT AS bytes_removed
FROM (SELECT r.year, r.contributor,
          r.text_bytes::BIGINT - if(r.parent_rid IS NULL, 0, p.text_bytes) AS change
      FROM {UNIQUE_REVISIONS} r
      LEFT JOIN {UNIQUE_REVISIONS} p ON p.aid = r.aid AND p.rid = r.parent_rid)
GROUP BY year, contributor"""


def year_end_snapshots(
    spark: SparkSession, data_dir: str, first_year: int = 2002, last_year: int = 2016
) -> DataFrame:
    """Build a snapshot of every article as of the end of each year."""
    return histories.build_year_end_snapshots(
        read_revisions(spark, data_dir), first_year, last_year
    )


YEAR_END_SNAPSHOTS_SQL = f"""
SELECT aid, as_of::INT AS year, last(rid ORDER BY r.ts, r.rid) AS rid,
    last(contributor ORDER BY r.ts, r.rid) AS contributor, max(ts) AS ts,
    count(*) AS n_revisions, count(DISTINCT r.contributor) AS n_contributors
FROM (SELECT *, unnest(range(greatest(year, 2002), 2017)) AS as_of FROM {UNIQUE_REVISIONS}) r
GROUP BY aid, as_of"""


def article_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an article had a spike in revisions from several contributors."""
    return histories.detect_edit_bursts(read_revisions(spark, data_dir))


ARTICLE_EDIT_BURSTS_SQL = f"""
WITH busy AS (
    SELECT aid, day, count(*) AS n_revisions, count(DISTINCT contributor) AS n_contributors
    FROM {UNIQUE_REVISIONS} GROUP BY aid, day HAVING n_revisions >= 10 AND n_contributors >= 3)
SELECT busy.*, count(r.rid) AS n_before
FROM busy LEFT JOIN {UNIQUE_REVISIONS} r
    ON r.aid = busy.aid AND r.day BETWEEN busy.day - 30 AND busy.day - 1
GROUP BY ALL HAVING n_revisions > n_before"""


def identity_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions that restore an article's earlier text and report what they revert."""
    return reverts.find_identity_reverts(read_revisions(spark, data_dir)).drop("ts")


_REVERTS = f"""(
    WITH timeline AS (
        SELECT *, row_number() OVER article AS seq, lag(contributor) OVER article AS undone
        FROM {UNIQUE_REVISIONS} WINDOW article AS (PARTITION BY aid ORDER BY ts, rid))
    SELECT r.aid, r.rid, r.contributor, r.ts, old.rid AS restored_rid,
        r.seq - old.seq - 1 AS n_undone, r.undone AS undone_contributor
    FROM timeline r ASOF JOIN timeline old
        ON r.aid = old.aid AND r.sha1 = old.sha1 AND r.seq > old.seq
    WHERE r.sha1 <> '' AND n_undone > 0)"""

IDENTITY_REVERTS_SQL = f"SELECT * EXCLUDE (ts) FROM {_REVERTS}"


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of contributors who revert each other on the same article."""
    return reverts.find_edit_wars(read_revisions(spark, data_dir))


EDIT_WARS_SQL = f"""
WITH blows AS (
    SELECT aid, contributor, undone_contributor, count(*) AS n, min(ts) AS t0, max(ts) AS t1
    FROM {_REVERTS} WHERE contributor <> '' GROUP BY ALL)
SELECT a.aid, a.contributor AS contributor_a, b.contributor AS contributor_b, a.n AS n_by_a,
    b.n AS n_by_b, least(a.t0, b.t0) AS first_ts, greatest(a.t1, b.t1) AS last_ts
FROM blows a JOIN blows b ON a.aid = b.aid AND a.contributor = b.undone_contributor
    AND b.contributor = a.undone_contributor AND a.contributor < b.contributor"""
