"""Preview a dump's first article as text without parsing the entire dump."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_add

from revloom.functions.rendering import format_article
from revloom.operators.articles import preview_articles
from revloom.sources import dumps
from revloom.sources.scratch import Snapshot, read_snapshots, snapshot
from revloom.sources.skipping import build_pruning_predicate

_RANGE_GROWTH_FACTOR = 16
_MAX_RECORD_ID = 2**63 - 1


def preview_files(spark: SparkSession, location: dumps.Location) -> str | None:
    """Scan XML files in path order and return the first article as text, or None if not found."""
    records = dumps.scan_pages(spark, location)
    files = dumps.list_dump_files(spark, {1: location})
    for file in files.orderBy("file_name").toLocalIterator():
        parsed = dumps.parse_pages(records.filter(col("file_name") == file.file_name))
        if (
            first_row := dumps.select_valid_articles(parsed)
            .select(format_article())
            .first()
        ):
            return first_row[0]
    return None


def preview_records(records: DataFrame) -> DataFrame:
    """Preview the article with the lowest ``record_id`` in each dump.

    Parses exponentially growing id ranges until every dump has either produced an article or run
    out of records.
    """
    pending = _snapshot_min_record_ids(records)
    range_size = _RANGE_GROWTH_FACTOR
    previews = []
    while True:
        parsed = dumps.parse_pages(
            _filter_next_id_range(records, pending.rows, range_size)
        )
        previews.append(
            snapshot(
                preview_articles(dumps.select_valid_articles(parsed), "record_id"),
                "preview",
            )
        )
        if previews[-1].n_rows == pending.n_rows:
            return read_snapshots(previews)
        remaining = pending.rows.join(previews[-1].rows, "dump_no", "left_anti")
        pending = _snapshot_min_record_ids(
            records.join(remaining, "dump_no").filter(_is_past_range_end(range_size))
        )
        range_size = min(range_size * _RANGE_GROWTH_FACTOR, _MAX_RECORD_ID)


def _snapshot_min_record_ids(records: DataFrame) -> Snapshot:
    return snapshot(
        records.groupBy("dump_no").agg(F.min("record_id").alias("first_id")), "firsts"
    )


def _filter_next_id_range(
    records: DataFrame, pending: DataFrame, range_size: int
) -> DataFrame:
    def in_range(min_id: int, max_id: int) -> Column:
        return col("record_id").between(
            min_id, min(max_id + range_size, _MAX_RECORD_ID)
        )

    candidates = records.filter(
        build_pruning_predicate(pending, "first_id", in_range)
    ).join(pending, "dump_no")
    return candidates.filter(
        (col("record_id") >= col("first_id")) & ~_is_past_range_end(range_size)
    )


def _is_past_range_end(range_size: int) -> Column:
    return (col("record_id") > try_add("first_id", lit(range_size))).eqNullSafe(True)
