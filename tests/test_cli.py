"""Test the CLI using the test Spark session. The malformed dump is synthetic."""

from pathlib import Path

import pytest

from revloom import cli
from revloom.plans import loads, merges, summaries
from revloom.streaming import articles, ingest, totals
from tests.made_up import MALFORMED_DUMP, write_file


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args], spark)
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_report_commands_print_expected_output(run, dump_files, tmp_path):
    dump_paths = dump_files.values()
    report = run(
        "report", *dump_paths, "--contributor", "ann", "--headcount-year", 2012
    )
    assert "|Q8||1|\n|Q9|ann|2|\n|Q10||3|\n|Q11||1|" in report
    assert "|1|1|ann|3|\n|2|1||1|" in run("top", *dump_paths, "--k", 1)
    assert "|ann|3|1|true|" in run("compare", *dump_paths, "--year", 2013)
    assert run("preview", dump_files[2]).startswith(
        "5,Gamma\n\t51,ann,2013-01-15T00:00:00Z\n"
    )
    berlin_report = run(
        "year-report", *dump_paths, "--contributor", "ann", "--zone", "Europe/Berlin"
    )
    assert "|2013|2|2|2|1|1|\n|2014|1|4|4|1|0|" in berlin_report
    assert "|unclosed|0|3|7|" in run("audit", dump_files[1], "--store", tmp_path)
    assert "|no_revisions|2|" in run("validate", dump_files[1], "--store", tmp_path)


def test_store_commands_populate_tables(run, dump_files, odd_dir, store):
    feed_glob = f"{odd_dir}/revision_feed*"
    landing_dir = Path(dump_files[1]).parent
    commands = {
        loads.ARTICLES: ["load", dump_files[1], "--strict"],
        loads.FLAT_REVISIONS: ["load-flat", dump_files[1]],
        merges.MERGED_ARTICLES: ["merge-exports", odd_dir],
        merges.MERGED_REVISIONS: ["merge-feed", odd_dir],
        summaries.YEAR_COUNTS: ["refresh-counts", odd_dir],
        ingest.EXPORTED_REVISIONS: [
            "follow-exports",
            landing_dir,
            "--name-pattern",
            r"dump((\d)).xml",
        ],
        totals.YEAR_TOTALS: ["follow-feed", "year-totals", feed_glob],
        articles.ALERTS: ["follow-activity", feed_glob, odd_dir],
    }
    for table, command in commands.items():
        run(*command, "--store", store.path)
        assert store.read(table).count() > 0


@pytest.mark.parametrize(
    "command",
    [
        ["export-articles"],
        ["export-years"],
        ["export-rankings"],
        ["extract", "--namespace", "", "--before", "2014-01-01"],
        ["export-contributors"],
        ["export-count", "--contributor", "ann", "--year", 2013],
    ],
)
def test_export_commands_write_files_and_refuse_to_overwrite(
    run, dump_files, tmp_path, command
):
    run(*command, dump_files[1], "--target", tmp_path)
    assert any("ann" in part.read_text() for part in tmp_path.rglob("part-*.txt"))
    with pytest.raises(SystemExit, match="1"):
        run(*command, dump_files[1], "--target", tmp_path)


def test_query_writes_parquet_output(spark, run, odd_dir, tmp_path):
    run("query", "rank_contributors", odd_dir, "--output", tmp_path / "out")
    assert (
        spark.read.parquet(str(tmp_path / "out"))
        .filter("place = 1")
        .first()
        .contributor
        == "Bot"
    )


def test_ranking_is_printed_in_rank_order(run, sample_dir):
    lines = run("query", "rank_articles", sample_dir, "--show", 400).splitlines()[3:403]
    assert [int(line.split("|")[1]) for line in lines] == list(range(1, 401))


def test_train_saves_model_and_report(run, odd_dir, tmp_path):
    assert "|Bot|" in run("train", "bots", odd_dir, "--run-folder", tmp_path)
    assert (tmp_path / "model").is_dir() and "auc" in (
        tmp_path / "report.json"
    ).read_text()
    with pytest.raises(SystemExit, match="1"):
        run("train", "bots", odd_dir, "--run-folder", tmp_path)


def test_converted_dumps_can_be_queried(run, dump_files, tmp_path):
    run("convert", *dump_files.values(), "--data-dir", tmp_path)
    assert "|1|7|3|6|4|" in run("query", "dump_totals", tmp_path)
    assert "|4|4|3|" in run("query", "count_common_contributors", tmp_path)


def test_strict_mode_fails_and_reports_bad_records(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("top", write_file(tmp_path / "a.xml", MALFORMED_DUMP), "--strict")
    assert "bad records: {'bad_timestamp': 1}" in capsys.readouterr().err


def test_missing_dump_error_includes_path(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("top", tmp_path / "nowhere")
    assert "nowhere does not exist" in capsys.readouterr().err
