"""Jobs that incrementally merge exported pages and feed revisions into stored tables.

Each merged row records its source file or delivery and is overwritten only by a newer version, so
merges are idempotent and independent of ordering and batching. Each merge is a single commit. It
rewrites only partitions with superseded rows (copy-on-write), so readers need only a plain scan.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, transform, when

from revloom import schemas
from revloom.functions.expressions import or_empty
from revloom.functions.fields import MISSING_ID
from revloom.operators.deliveries import get_latest_versions, filter_upserts
from revloom.operators.differences import diff_articles
from revloom.operators.filters import with_year
from revloom.sources import dumps
from revloom.sources.feed import (
    INVALID_DELIVERIES,
    filter_invalid_deliveries,
    filter_valid_deliveries,
)
from revloom.sources.scratch import scratch_scope, snapshot
from revloom.sources.store import Commit, Store, Table

MERGED_ARTICLES = Table(
    "merged_articles",
    f"{schemas.ARTICLES}, file_id bigint, received_at timestamp, piece int",
    key=("dump_no", "aid"),
    partition_by=("dump_no",),
)
REJECTED_PAGES = Table(
    "rejected_pages",
    "file_id bigint, piece int, dump_no int, status string, bad_value string, page_xml string",
    key=("file_id", "piece"),
)
MERGED_REVISIONS = Table(
    "merged_revisions",
    "dump_no int, rid bigint, aid bigint, title string, contributor string, ts timestamp, "
    "year int, delivery_id bigint",
    key=("dump_no", "rid"),
    partition_by=("year",),
)

# Status of an otherwise valid exported page that has no id to use as a merge key.
NO_PAGE_ID = "no_page_id"

_EXPORT_VERSION = ["received_at", "file_id", "piece"]

log = logging.getLogger(__name__)


def init_merged_articles(articles: DataFrame, store: Store) -> None:
    """Create ``MERGED_ARTICLES`` from ``articles`` if the table does not exist."""
    revisions = transform(
        "revisions",
        lambda rev: rev.withField("contributor", or_empty(rev["contributor"])),
    )
    null_version_cols = dict.fromkeys(["file_id", "received_at", "piece"], lit(None))
    store.create(
        MERGED_ARTICLES,
        articles.withColumns({"revisions": revisions, **null_version_cols}),
    )


def merge_exports(files: DataFrame, store: Store) -> DataFrame:
    """Upsert pages from export files into ``MERGED_ARTICLES`` and return the table.

    Duplicates resolve to the latest arrival, with ties broken by highest file id and then by last
    position in the file. Invalid pages and pages without an id are written to ``REJECTED_PAGES``.
    """
    with scratch_scope(), store.commit() as commit:
        articles, rejected = _parse_exports(files)
        _upsert_newer(store, commit, MERGED_ARTICLES, articles, _EXPORT_VERSION)
        commit.upsert(REJECTED_PAGES, rejected)
    return store.read(MERGED_ARTICLES)


def diff_exports(files: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the changes ``merge_exports`` would make to each ``existing`` article (a dry run)."""
    articles, _ = _parse_exports(files)
    latest = snapshot(
        get_latest_versions(articles, MERGED_ARTICLES.key, _EXPORT_VERSION), "winners"
    )
    incoming = latest.rows.select("dump_no", "aid", "file_id", "title", "revisions")
    return diff_articles(incoming, existing)


def init_merged_revisions(revisions: DataFrame, store: Store) -> None:
    """Create ``MERGED_REVISIONS`` from flat revisions if the table does not exist."""
    store.create(
        MERGED_REVISIONS, with_year(revisions).withColumn("delivery_id", lit(None))
    )


def merge_feed(feed: DataFrame, store: Store) -> DataFrame:
    """Upsert each revision's latest delivery into ``MERGED_REVISIONS`` and return the table.

    Deliveries missing a revision id or timestamp are written to ``INVALID_DELIVERIES``.
    """
    deliveries = with_year(filter_valid_deliveries(feed)).drop("arrived_at")
    with store.commit() as commit:
        _upsert_newer(store, commit, MERGED_REVISIONS, deliveries, ["delivery_id"])
        commit.upsert(INVALID_DELIVERIES, filter_invalid_deliveries(feed))
    return store.read(MERGED_REVISIONS)


def _parse_exports(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse export files into valid articles and rejected pages (invalid or missing an id)."""
    status = col("status")
    is_missing_id = (status == dumps.OK) & (col("aid") == MISSING_ID)
    is_rejected = ~status.isin(dumps.OK, dumps.NO_REVISIONS)
    parsed = (
        dumps.parse_pages(dumps.split_pages(files))
        .withColumn("status", when(is_missing_id, NO_PAGE_ID).otherwise(status))
        .withColumn("page_xml", when(is_rejected, col("page_xml")))
    )
    count_exprs = {
        reason: count_if(status == reason)
        for reason in (*dumps.ERROR_STATUSES, NO_PAGE_ID)
    }
    pages = snapshot(parsed, "exported-pages", **count_exprs)
    if rejected_counts := {reason: n for reason, n in pages.metrics.items() if n}:
        log.warning("left out exported pages: %s", rejected_counts)
    return dumps.select_valid_articles(pages.rows), pages.rows.filter(is_rejected)


def _upsert_newer(
    store: Store,
    commit: Commit,
    table: Table,
    updates: DataFrame,
    version_cols: list[str],
) -> None:
    # Rows that were never merged have a null version, so Parquet statistics let the scan skip them.
    previously_merged = store.read(table).filter(col(version_cols[0]).isNotNull())
    existing = previously_merged.select(*table.key, *version_cols)
    latest = get_latest_versions(updates, table.key, version_cols)
    commit.upsert(table, filter_upserts(latest, existing, table.key, version_cols))
    commit.compact(table)
