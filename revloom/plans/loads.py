"""Jobs that validate dumps and load them into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, lit, size, when

from revloom import schemas
from revloom.functions.revision_lists import select_entry_fields
from revloom.operators.articles import flatten_revisions
from revloom.operators.pages import HISTORY_FIELDS, flatten_history
from revloom.sources import dumps
from revloom.sources.dumps import BAD_RECORDS, LENIENT, Dumps, OnBadRecords
from revloom.sources.scratch import scratch_scope, snapshot
from revloom.sources.store import Store, Table
from revloom.sources.tables import write_table

ARTICLES = Table("articles", schemas.ARTICLES, partition_by=("dump_no",))
FLAT_REVISIONS = Table(
    "revisions",
    "dump_no int, year int, aid bigint, title string, pos int, rid bigint, contributor string, "
    "ts timestamp",
    partition_by=("dump_no", "year"),
)
LOADED_FILES = Table("loaded_files", "dump_no int, file_name string")
STATUS_COUNTS = Table(
    "status_counts", "dump_no int, file_name string, status string, count bigint"
)

_FILE_KEY = ["dump_no", "file_name"]

log = logging.getLogger(__name__)


def load_article_table(
    locations: Dumps, store: Store, strict: bool = False
) -> DataFrame:
    """Load XML dumps into ``ARTICLES``, overwriting any existing data.

    Bad records go to ``BAD_RECORDS``. In ``strict`` mode they fail the job and nothing is committed.
    """
    with scratch_scope(), store.commit() as commit:
        loaded = dumps.load_dumps(store.spark, locations, OnBadRecords(strict))
        commit.replace(ARTICLES, loaded.articles)
        commit.replace(BAD_RECORDS, loaded.bad_records)
    return store.read(ARTICLES)


def convert_dumps(
    spark: SparkSession,
    locations: Dumps,
    data_dir: str,
    bad_record_policy: OnBadRecords = LENIENT,
) -> None:
    """Convert XML dumps to the ``articles`` and ``revisions`` input tables in a single scan."""
    records = dumps.scan_dumps(spark, locations)
    with scratch_scope():
        articles = dumps.load_records(
            records, bad_record_policy, **HISTORY_FIELDS
        ).articles
        write_table(
            articles.withColumn("revisions", select_entry_fields()),
            data_dir,
            "articles",
        )
        write_table(flatten_history(articles), data_dir, "revisions")


def validate_records(records: DataFrame, store: Store) -> DataFrame:
    """Return ``status``, ``n_revisions``, ``bad_value`` and ``cut_off`` (truncated) per record.

    Writes bad records to ``BAD_RECORDS`` and per-file status counts to ``STATUS_COUNTS``.
    """
    xml = col("page_xml")
    validated = dumps.parse_pages(records).select(
        *(name for name in records.columns if name != "page_xml"),
        "status",
        size("revisions").cast("bigint").alias("n_revisions"),
        "bad_value",
        (xml.contains("<page>") & ~xml.contains(dumps.PAGE_END)).alias("cut_off"),
        when(dumps.is_bad_record(), xml).alias("page_xml"),
    )
    results = snapshot(validated, "verdicts", n_bad=count("page_xml"))
    with store.commit() as commit:
        commit.replace(BAD_RECORDS, results.rows.filter(dumps.is_bad_record()))
        commit.replace(
            STATUS_COUNTS, results.rows.groupBy(*_FILE_KEY, "status").count()
        )
    log.info("%d of %d records are bad", results.metrics["n_bad"], results.n_rows)
    return results.rows.drop("page_xml")


def build_revision_table(
    records: DataFrame,
    store: Store,
    files: DataFrame | None = None,
    files_per_commit: int = 1_000,
) -> DataFrame:
    """Incrementally append revisions from files not yet loaded to ``FLAT_REVISIONS``.

    Each batch of files is committed together with its ``LOADED_FILES`` entries, so the job can be
    interrupted at any point and safely rerun. ``files`` optionally lists the ``dump_no`` and
    ``file_name`` of the records, which avoids scanning them for those values.
    """
    files = (records if files is None else files).select(*_FILE_KEY).distinct()
    with scratch_scope():
        pending = snapshot(
            files.join(store.read(LOADED_FILES), _FILE_KEY, "left_anti"), "files"
        )
        for offset in range(0, pending.n_rows, files_per_commit):
            batch = (
                pending.rows.orderBy(*_FILE_KEY).offset(offset).limit(files_per_commit)
            )
            with scratch_scope(), store.commit() as commit:
                loaded = dumps.load_records(_filter_records_by_files(records, batch))
                commit.append(FLAT_REVISIONS, flatten_revisions(loaded.articles))
                commit.append(BAD_RECORDS, loaded.bad_records)
                commit.append(LOADED_FILES, batch)
    return store.read(FLAT_REVISIONS)


def _filter_records_by_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Filter on literal file names instead of joining, so that the scan prunes all other files."""
    predicate = lit(False)
    for dump_no, file_names in (
        files.groupBy("dump_no").agg(collect_list("file_name")).collect()
    ):
        predicate |= (col("dump_no") == dump_no) & col("file_name").isin(file_names)
    return records.filter(predicate)
