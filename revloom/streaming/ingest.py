"""Streaming jobs that ingest export files and feed deliveries into revision tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from revloom.operators.articles import flatten_revisions
from revloom.operators.deliveries import deduplicate_deliveries
from revloom.sources import dumps
from revloom.sources.dumps import BAD_RECORDS, EXPORT_NAME_PATTERN
from revloom.sources.feed import (
    INVALID_DELIVERIES,
    filter_invalid_deliveries,
    is_valid_delivery,
    filter_valid_deliveries,
)
from revloom.sources.scratch import snapshot
from revloom.sources.store import Commit, Table
from revloom.streaming.job import LiveJob

EXPORTED_REVISIONS = Table(
    "exported_revisions",
    "file_id bigint, dump_no int, aid bigint, title string, pos int, rid bigint, "
    "contributor string, ts timestamp, file_name string",
)
UNIQUE_REVISIONS = Table(
    "unique_revisions",
    "rid bigint, delivery_id bigint, dump_no int, aid bigint, title string, contributor string, "
    "ts timestamp",
    key=("rid",),
)


def ingest_exports(
    job: LiveJob, records: DataFrame, name_pattern: str = EXPORT_NAME_PATTERN
) -> None:
    """Append revisions from streamed export files (``read_page_stream``) to ``EXPORTED_REVISIONS``.

    The two capture groups of ``name_pattern`` extract the dump number and file ID from the path. Bad
    records, and all records of files that do not match, go to ``BAD_RECORDS`` in the same commit.
    """
    has_bad_file_name = col("dump_no").isNull() | col("file_id").isNull()
    error_columns = {"status": lit(dumps.BAD_FILE_NAME), "bad_value": col("file_name")}

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        parsed = dumps.parse_pages(batch).withColumns(
            {
                name: when(has_bad_file_name, value).otherwise(col(name))
                for name, value in error_columns.items()
            }
        )
        loaded = dumps.load_parsed(parsed)
        commit.append(EXPORTED_REVISIONS, flatten_revisions(loaded.articles))
        if loaded.n_bad_records:
            commit.append(BAD_RECORDS, loaded.bad_records)

    job.run(
        EXPORTED_REVISIONS.name,
        dumps.with_file_numbers(records, name_pattern),
        write_batch,
    )


def deduplicate_feed(job: LiveJob, feed: DataFrame) -> None:
    """Deduplicate the feed into ``UNIQUE_REVISIONS``, keeping each revision's first delivery.

    The first delivery is the one with the lowest ID, regardless of processing order.
    Deliveries without a revision ID or timestamp go to ``INVALID_DELIVERIES`` in the same commit.
    """

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        changes = snapshot(batch, "deliveries", n_broken=count("broken_id"))
        commit.upsert(UNIQUE_REVISIONS, filter_valid_deliveries(changes.rows))
        if changes.metrics["n_broken"]:
            commit.upsert(INVALID_DELIVERIES, filter_invalid_deliveries(changes.rows))

    # Give each invalid delivery its own key so that it is not deduplicated against any other.
    keyed = feed.withColumn("broken_id", when(~is_valid_delivery(), col("delivery_id")))
    job.run(
        UNIQUE_REVISIONS.name,
        deduplicate_deliveries(keyed, ["rid", "broken_id"]),
        write_batch,
    )
