"""Tests for reading XML dumps. All dumps are synthetic; some are deliberately malformed."""

import bz2
import gzip
import re
from urllib.parse import unquote

import pytest

from revloom.operators.articles import flatten_revisions, preview_articles
from revloom.plans import audits, previews
from revloom.sources import dumps
from revloom.sources.dumps import BAD_RECORDS, OnBadRecords
from revloom.sources.store import Store
from revloom.sources.tables import read_table
from tests.made_up import (
    MALFORMED_DUMP,
    FIRST_DUMP,
    SECOND_DUMP,
    dump_xml,
    page_xml,
    revision_xml,
    write_file,
    write_tables,
)
from tests.support import (
    parse_utc,
    to_row_multiset,
    measured_work,
    get_physical_plan,
    rows,
    setting,
)


def test_records_concatenate_to_file_content_plus_closing_tag(spark, tmp_path):
    text = FIRST_DUMP.replace("\n", "\r\n")
    records = rows(
        dumps.scan_pages(spark, write_file(tmp_path / "a.xml", text)).select("page_xml")
    )
    assert len(records) == 5
    assert "".join(record for (record,) in records) == text + "</page>"


def test_scan_pages_matches_split_pages(spark, tmp_path):
    texts = [
        "",
        "</page></page> </page>",
        "<page>cut off </pa",
        "</page</page>x",
        FIRST_DUMP,
    ]
    for file_id, text in enumerate(texts):
        write_file(tmp_path / f"dump_2_file_{file_id}.xml", text)
    scanned_df = dumps.with_file_numbers(dumps.scan_pages(spark, str(tmp_path)))
    xml_df = spark.createDataFrame(enumerate(texts), "file_id bigint, file_xml string")
    columns = ["file_id", "page_xml"]
    assert to_row_multiset(scanned_df.select(columns)) == to_row_multiset(
        dumps.split_pages(xml_df).select(columns)
    )
    assert rows(scanned_df.select("dump_no").distinct()) == [(2,)]


def test_location_accepts_file_directory_glob_or_list(spark, tmp_path):
    first_path = write_file(tmp_path / "a 1.xml", FIRST_DUMP)
    second_path = write_file(tmp_path / "a 2.xml", SECOND_DUMP)
    locations = {
        1: first_path,
        2: str(tmp_path),
        3: f"{tmp_path}/*2.xml",
        4: [first_path, second_path],
    }
    articles = dumps.load_dumps(spark, locations).articles
    assert dict(rows(articles.groupBy("dump_no").count())) == {1: 3, 2: 4, 3: 1, 4: 4}
    files = articles.select("dump_no", "file_name").distinct()
    assert to_row_multiset(dumps.list_dump_files(spark, locations)) == to_row_multiset(
        files
    )


def test_dump_files_are_discovered_recursively(spark, tmp_path):
    for name in ("top.xml", "sub/a.xml", "sub/part=1/a.xml"):
        write_file(tmp_path / name, SECOND_DUMP)
    files = dumps.load_dumps(spark, {1: str(tmp_path)}).articles.select(
        "dump_no", "file_name"
    )
    assert len(to_row_multiset(files)) == 3
    assert to_row_multiset(files) == to_row_multiset(
        dumps.list_dump_files(spark, {1: str(tmp_path)})
    )


def test_audit_lists_all_files_regardless_of_path_or_compression(store, tmp_path):
    xml_bytes = FIRST_DUMP.replace("wiki>", "mediawiki>").encode()
    folder = tmp_path / "dump files"
    files = {
        "a.xml": xml_bytes,
        "sub/b.xml.gz": gzip.compress(xml_bytes),
        "sub/cut é.xml.bz2": bz2.compress(xml_bytes[:-25]),
        "damaged.xml": MALFORMED_DUMP.encode(),
        "no bytes.xml": b"",
        "nothing.xml.gz": gzip.compress(b""),
    }
    (folder / "sub").mkdir(parents=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)

    def to_relative_path(path):
        return path and unquote(path).removeprefix(f"file:{folder}/")

    actual = [
        (
            to_relative_path(f.file_name),
            f.n_bytes,
            f.state,
            f.n_bad,
            f.n_revisions,
            to_relative_path(f.original),
        )
        for f in audits.audit_files(str(folder), store).collect()
    ]
    assert sorted(actual) == [
        ("a.xml", len(xml_bytes), "complete", 0, 7, None),
        ("damaged.xml", len(MALFORMED_DUMP), "unclosed", 1, 1, None),
        ("no bytes.xml", 0, "empty", 0, 0, None),
        ("nothing.xml.gz", 0, "empty", 0, 0, None),
        ("sub/b.xml.gz", len(xml_bytes), "complete", 0, 7, "a.xml"),
        ("sub/cut é.xml.bz2", len(xml_bytes) - 25, "cut_off", 0, 6, None),
    ]


def test_audit_reports_exact_size_and_end_of_file_state(store, tmp_path):
    states = {
        "<page>": "cut_off",
        "</page>": "unclosed",
        "</page></page>": "unclosed",
        "<page>é": "cut_off",
        "<page>é</page": "cut_off",
        "<page>é</page>": "unclosed",
        "<page>é</page><page>": "cut_off",
        "</mediawiki>": "complete",
        "</mediawiki></page>": "complete",
        "</mediawiki><page>": "cut_off",
    }
    for file_id, text in enumerate(states):
        write_file(tmp_path / "files" / f"dump_1_file_{file_id}.xml", text)
    audit_df = audits.audit_files(str(tmp_path / "files"), store).orderBy("file_id")
    expected = [(len(text.encode()), state, None) for text, state in states.items()]
    assert rows(audit_df.select("n_bytes", "state", "copy_of")) == expected


def test_audit_detects_duplicate_files_read_in_multiple_splits(
    spark, store, tmp_path, tiny_slices
):
    pages = [
        page_xml(aid, "é", revision_xml(aid, "2013-01-01T00:00:00Z"))
        for aid in range(1500)
    ]
    swapped = [*pages[:700], pages[701], pages[700], *pages[702:]]
    original, reordered = (
        f"{''.join(page_list)}</mediawiki>".encode() for page_list in (pages, swapped)
    )
    files = {
        "1.xml": original,
        "2.xml.gz": gzip.compress(original),
        "3.xml.bz2": bz2.compress(original, 1),
        "4.xml": reordered,
    }
    for name, content in files.items():
        (tmp_path / f"dump_1_file_{name}").write_bytes(content)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "5003"):
        audit_df = audits.audit_files(f"{tmp_path}/dump_*", store).orderBy("file_id")
    expected = [
        (len(original), "complete", 1500, copy_of) for copy_of in (None, 1, 1, None)
    ]
    assert (
        rows(audit_df.select("n_bytes", "state", "n_articles", "copy_of")) == expected
    )


@pytest.mark.parametrize(
    ("suffix", "pack"),
    [("", bytes), (".gz", gzip.compress), (".bz2", lambda data: bz2.compress(data, 1))],
)
def test_history_round_trips_across_compression_codecs_and_splits(
    spark, tmp_path, suffix, pack
):
    history = [
        (
            aid,
            pos,
            aid * 10 + pos,
            f"é{aid * pos % 7}",
            parse_utc(f"{2002 + aid % 15}-03-01T10:00:00"),
        )
        for aid in range(1500)
        for pos in range(aid % 4)
    ]
    pages = {aid: [] for aid in range(1500)}
    for aid, _, rid, contributor, ts in history:
        pages[aid].append(
            revision_xml(rid, ts.isoformat(), contributor, "\U0001f600" * (rid % 50))
        )
    xml = dump_xml(
        *(page_xml(aid, "T", *revisions) for aid, revisions in pages.items())
    )
    (tmp_path / f"dump.xml{suffix}").write_bytes(pack(xml.encode()))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "5003"):
        records = dumps.scan_pages(spark, str(tmp_path))
        assert suffix == ".gz" or records.rdd.getNumPartitions() > 1
        loaded = flatten_revisions(
            dumps.select_valid_articles(dumps.parse_pages(records))
        )
        assert (
            sorted(rows(loaded.select("aid", "pos", "rid", "contributor", "ts")))
            == history
        )


def test_parse_pages_assigns_first_matching_status(spark):
    ts = "2013-01-01T00:00:00Z"
    valid = revision_xml(11, ts)
    missing_ts = revision_xml(12, "")
    cases = {
        page_xml(1, "T", valid): ("ok", None, 1),
        page_xml("", "T", valid): ("ok", None, 11),
        page_xml("", "T", revision_xml("", ts)): ("ok", None, -1),
        page_xml(1, "T", valid, missing_ts)[:-30]: ("ok", None, 1),
        page_xml(1, "T"): ("no_revisions", None, 1),
        "\n</wiki>\n": ("no_revisions", None, -1),
        page_xml("p1", "T", missing_ts): ("bad_page_id", "p1", None),
        page_xml(1, "T", missing_ts, revision_xml(" 3 ", ts)): (
            "bad_revision_id",
            " 3 ",
            1,
        ),
        page_xml(1, "T", valid, missing_ts, revision_xml(4, "soon")): (
            "bad_timestamp",
            "",
            1,
        ),
    }
    records = spark.createDataFrame([(xml,) for xml in cases], "page_xml string")
    parsed = dumps.parse_pages(records).select("status", "bad_value", "aid")
    assert rows(parsed) == list(cases.values())


def test_bad_records_are_dropped_logged_and_quarantined(spark, tmp_path, caplog):
    location = write_file(tmp_path / "a.xml", MALFORMED_DUMP)
    quarantine = str(tmp_path / "bad")
    loaded = dumps.load_dumps(spark, {1: location}, OnBadRecords(quarantine=quarantine))
    assert rows(loaded.articles.select("title")) == [("Sound",)]
    assert loaded.n_bad_records == 1
    assert "{'bad_timestamp': 1}" in caplog.text and "a.xml" in caplog.text
    (bad_record,) = Store(spark, quarantine).read(BAD_RECORDS).collect()
    assert (bad_record.status, bad_record.bad_value) == ("bad_timestamp", "2013-01-02")
    assert (
        bad_record.file_name.endswith("a.xml") and bad_record.page_xml in MALFORMED_DUMP
    )


def test_strict_load_fails_on_bad_record(spark, tmp_path):
    location = write_file(tmp_path / "a.xml", MALFORMED_DUMP)
    with pytest.raises(
        dumps.BadRecordsError, match="bad_timestamp.*'2013-01-02' in .*a.xml"
    ):
        dumps.load_dumps(spark, {1: location}, OnBadRecords(strict=True))


def test_parsing_extracts_revisions_once_without_shuffle(spark, tmp_path):
    records = dumps.scan_pages(spark, write_file(tmp_path / "a.xml", FIRST_DUMP))
    plan = get_physical_plan(
        flatten_revisions(dumps.select_valid_articles(dumps.parse_pages(records)))
    )
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan


def test_preview_renders_first_article(spark, tmp_path):
    loaded = dumps.load_dumps(spark, {1: write_file(tmp_path / "a.xml", FIRST_DUMP)})
    preview = preview_articles(loaded.articles.filter("aid > 2"))
    assert rows(preview) == [(1, 4, "4,Beta\n\t41,007,2013-08-08T08:08:08Z\n")]


def test_preview_files_stops_at_first_article(spark, tmp_path):
    revision = revision_xml(1, "2013-01-01T00:00:00Z")
    pages = [page_xml(aid, "T", revision) for aid in range(900, 0, -1)]
    for name, xml in {
        "a.xml": dump_xml(),
        "b.xml": dump_xml(*pages),
        "c.xml": FIRST_DUMP,
    }.items():
        write_file(tmp_path / name, xml)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "9000"), measured_work(
        spark
    ) as metrics:
        assert previews.preview_files(spark, str(tmp_path)).startswith("900,T\n")
    assert metrics.rows_read < 20
    assert previews.preview_files(spark, str(tmp_path / "a.xml")) is None


def test_preview_records_skips_bad_records_and_pushes_down_id_filter(spark, tmp_path):
    valid, invalid = (
        page_xml(1, "T", revision_xml(1, ts)) for ts in ("2013-01-01T00:00:00Z", "soon")
    )
    first_ids = {1: 0, 2: 10**6, 3: 2**63 - 1}
    pages_by_dump = {
        1: [invalid] * 400 + [valid, SECOND_DUMP],
        2: [SECOND_DUMP, valid],
        3: [invalid],
    }
    records = [
        {"record_id": record_id, "dump_no": dump_no, "page_xml": xml}
        for dump_no, pages in pages_by_dump.items()
        for record_id, xml in enumerate(pages, first_ids[dump_no])
    ]
    raw_pages = read_table(
        spark, write_tables(tmp_path, raw_pages=records), "raw_pages"
    )
    with measured_work(spark) as metrics:
        assert sorted(rows(previews.preview_records(raw_pages).drop("rendered"))) == [
            (1, 1),
            (2, 5),
        ]
    pushed_filters = re.findall(r"(.*)\nReadSchema: .*page_xml", "".join(metrics.plans))
    assert pushed_filters and all(
        "LessThanOrEqual(record_id" in line for line in pushed_filters
    )
