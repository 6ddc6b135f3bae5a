"""Tests for text exports, verified against the output files."""

from pathlib import Path

import pytest

from revloom.plans import exports
from revloom.sources.dumps import load_dumps
from revloom.sources.text import get_latest_version_folder, write_text
from tests.made_up import FIRST_DUMP, dump_xml, page_xml, revision_xml, write_file
from tests.support import parse_utc, rows, setting, stop_at_commit


def read_exported_text(spark, target, subfolder="") -> str:
    parts = sorted(
        Path(get_latest_version_folder(spark, str(target)), subfolder).glob("part-*")
    )
    return "".join(part.read_bytes().decode() for part in parts)


def test_year_groups(spark, dump_files, tmp_path):
    exports.export_year_groups(spark, dump_files, str(tmp_path))
    assert (
        read_exported_text(spark, tmp_path, "dump_no=1/year=2012")
        == "\t22,ann,2012-06-06T06:06:06Z\n"
    )
    assert sorted(
        read_exported_text(spark, tmp_path, "dump_no=2/year=2013").splitlines()
    ) == [
        "\t51,ann,2013-01-15T00:00:00Z",
        "\t52,Ann,2013-02-15T00:00:00Z",
        "\t53,,2013-03-15T00:00:00Z",
    ]


def test_contributor_revisions(spark, dump_files, tmp_path):
    exports.export_contributor_revisions(spark, dump_files, str(tmp_path))
    text = read_exported_text(spark, tmp_path, "dump_no=2")
    assert text.count("\n)\n") == 4
    assert "(007,\t54,007,2015-04-15T00:00:00Z\n)\n" in text


def test_contributor_year_count(spark, dump_files, tmp_path):
    exports.export_contributor_year_count(spark, dump_files, "007", 2013, str(tmp_path))
    assert [
        read_exported_text(spark, tmp_path, f"dump_no={dump_no}") for dump_no in (1, 2)
    ] == ["(007,1)\n", ""]


def test_articles(spark, dump_files, tmp_path):
    exports.export_articles(load_dumps(spark, dump_files).articles, str(tmp_path))
    articles = read_exported_text(spark, tmp_path, "dump_no=1").split("\n\n")
    assert len(articles) == 4 and "4,Beta\n\t41,007,2013-08-08T08:08:08Z" in articles


def test_rankings_are_sorted_across_part_files(spark, tmp_path):
    revision_counts = {f"Page {aid}": 1 + aid * 7 % 11 for aid in range(300)}
    revisions = [
        revision_xml(rid, "2013-01-01T00:00:00Z", f"user{rid}") for rid in range(11)
    ]
    xml = dump_xml(
        *(page_xml(1, title, *revisions[:n]) for title, n in revision_counts.items())
    )
    target = tmp_path / "out"
    dump = write_file(tmp_path / "a.xml", xml)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        exports.export_rankings(spark, {1: dump, 2: dump}, str(target))
    assert len(list(target.rglob("ranking=articles/part-*"))) > 2

    articles = sorted(revision_counts.items(), key=lambda entry: (-entry[1], entry[0]))
    contributors = [
        (f"user{rid}", sum(n > rid for n in revision_counts.values()))
        for rid in range(11)
    ]
    for ranking, entries in {
        "articles": articles,
        "contributors": contributors,
    }.items():
        expected = "".join(f"({name},{n})\n" for name, n in entries)
        assert (
            read_exported_text(spark, target, f"dump_no=2/ranking={ranking}")
            == expected
        )


def test_sub_dump_reloads_with_only_selected_revisions(spark, tmp_path):
    xml = FIRST_DUMP.replace("<page>", "<page><ns>0</ns>", 3)
    target = str(tmp_path / "out")
    dump = write_file(tmp_path / "a.xml", xml)
    pages = exports.extract_sub_dump(
        spark, {1: dump}, "0", parse_utc("2013-12-31T23:30:00"), target
    )
    assert sorted(rows(pages.drop("page_xml"))) == [(1, 1, 1, 2), (1, 2, 1, 2)]
    reloaded_df = load_dumps(
        spark, {1: get_latest_version_folder(spark, target)}
    ).articles
    actual = sorted(rows(reloaded_df.select("aid", "title", "revisions.rid")))
    assert actual == [(1, "Alpha &amp; Co", (11,)), (2, "Beta", (22,))]


def test_output_is_replaced_only_by_committed_overwrite(spark, tmp_path):
    old_df, new_df = (spark.sql(f"SELECT '{text}' AS line") for text in ("old", "néw"))
    write_text(old_df, "line", str(tmp_path))
    with pytest.raises(FileExistsError):
        write_text(new_df, "line", str(tmp_path))
    with stop_at_commit():
        write_text(new_df, "line", str(tmp_path), overwrite=True)
    assert read_exported_text(spark, tmp_path) == "old\n"
    write_text(new_df, "line", str(tmp_path), overwrite=True)
    assert read_exported_text(spark, tmp_path) == "néw\n"


def test_failed_export_can_be_retried(spark, tmp_path):
    lines = spark.sql("SELECT 'a' AS line")
    with stop_at_commit():
        write_text(lines, "line", str(tmp_path))
    write_text(lines, "line", str(tmp_path))
    assert read_exported_text(spark, tmp_path) == "a\n"


def test_unrelated_files_in_target_are_detected_and_preserved(
    spark, dump_files, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        exports.export_year_groups(spark, dump_files, str(tmp_path))
    exports.export_year_groups(spark, dump_files, str(tmp_path), overwrite=True)
    assert (tmp_path / "notes.txt").read_text() == "mine"
