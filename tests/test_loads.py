"""Tests for rerunning, interrupting and resuming table loads. The malformed dump is synthetic."""

import pytest

from revloom.plans import loads
from revloom.queries.pages import BUILD_REVISION_TABLE_SQL, VALIDATE_DUMP_RECORDS_SQL
from revloom.sources import dumps
from revloom.sources.dumps import BAD_RECORDS
from revloom.sources.tables import read_raw_pages
from tests.made_up import MALFORMED_DUMP, FIRST_DUMP, SECOND_DUMP, write_file
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    rows,
    run_sql,
    stop_at_commit,
)


def test_rerun_overwrites_articles_only_on_success(dump_files, store, tmp_path):
    malformed_files = {1: write_file(tmp_path / "a.xml", MALFORMED_DUMP)}
    assert loads.load_article_table(dump_files, store, strict=True).count() == 4
    with pytest.raises(dumps.BadRecordsError):
        loads.load_article_table(malformed_files, store, strict=True)
    assert store.read(loads.ARTICLES).count() == 4
    assert rows(
        loads.load_article_table(malformed_files, store).select("dump_no", "aid")
    ) == [(1, 6)]
    assert store.read(BAD_RECORDS).count() == 1


def test_validation_counts_statuses_and_quarantines_bad_records(spark, store, tmp_path):
    records = dumps.scan_dumps(
        spark, {1: write_file(tmp_path / "a.xml", MALFORMED_DUMP)}
    )
    loads.validate_records(records, store)
    status_counts = dict(
        rows(store.read(loads.STATUS_COUNTS).select("status", "count"))
    )
    assert status_counts == {"ok": 1, "bad_timestamp": 1, "no_revisions": 1}
    assert "Damaged" in store.read(BAD_RECORDS).first().page_xml


def test_interrupted_revision_load_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, store
):
    records = read_raw_pages(spark, odd_dir)
    with stop_at_commit(2):
        loads.build_revision_table(records, store, files_per_commit=1)
    assert rows(store.read(loads.LOADED_FILES)) == [(1, "a.xml")]
    for _ in range(2):
        table = loads.build_revision_table(records, store, files_per_commit=2)
        assert_matches_sql(table, odd_dir, BUILD_REVISION_TABLE_SQL)
    bad_records = run_sql(
        odd_dir, f"FROM ({VALIDATE_DUMP_RECORDS_SQL}) WHERE status LIKE 'bad%'"
    )
    assert store.read(BAD_RECORDS).count() == bad_records.num_rows > 0
    assert store.read(loads.LOADED_FILES).count() == 4


def test_revision_table_loads_incrementally_and_supports_partition_pruning(
    spark, store, tmp_path
):
    locations = {1: str(tmp_path / "dump")}
    for name, xml, expected_count in [
        ("a 1.xml", FIRST_DUMP, 7),
        ("b.xml", SECOND_DUMP, 11),
    ]:
        write_file(tmp_path / "dump" / name, xml)
        files = dumps.list_dump_files(spark, locations)
        table = loads.build_revision_table(
            dumps.scan_dumps(spark, locations), store, files
        )
        assert table.count() == expected_count
    plan = get_physical_plan(table.filter("dump_no = 1 AND year = 2013")).splitlines()
    (partition_filters,) = [
        line for line in plan if line.startswith("PartitionFilters")
    ]
    assert "= 1)" in partition_filters and "= 2013)" in partition_filters
