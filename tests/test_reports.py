"""Test the standard reports on two small dumps against hand-computed results."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, size

from revloom.operators import articles, compare, measures, years
from revloom.operators.filters import filter_by_key
from revloom.plans import reports
from revloom.sources.dumps import load_dumps
from tests.made_up import dump_xml, page_xml, revision_xml, write_file
from tests.support import to_row_multiset, rows


@pytest.fixture(scope="module")
def loaded(spark, dump_files):
    return load_dumps(spark, dump_files).articles


@pytest.fixture(scope="module")
def sides(loaded):
    return [
        filter_by_key(articles.flatten_revisions(loaded), dump_no=dump_no)
        for dump_no in (1, 2)
    ]


def test_history_report(spark, dump_files):
    settings = reports.ReportSettings("ann", min_revisions=3, min_contributors=3)
    report = reports.build_history_report(spark, dump_files[1], dump_files[2], settings)
    expected = {
        "Q1": [("revisions", 7), ("articles", 3)],
        "Q2": [("per_article", 6), ("distinct", 4)],
        "Q3": [("2013", 2), ("2014", 1)],
        "Q4": [("", 1)],
        "Q5": [("Alpha &amp; Co", 3), ("Beta", 3), ("Beta", 1)],
        "Q6": [("ann", 3), ("007", 2), ("", 1)],
        "Q7": [("2012", 1), ("2013", 3), ("2014", 3)],
        "Q8": [("", 3)],
        "Q9": [("ann", 2)],
        "Q10": [("", 3)],
        "Q11": [("", 1)],
    }
    assert to_row_multiset(report) == Counter(
        (q, *item) for q, items in expected.items() for item in items
    )


def test_history_report_accepts_custom_years_and_k(spark, dump_files):
    settings = reports.ReportSettings(
        "ann", 2014, headcount_year=2012, shared_year=2015, k=1
    )
    report = reports.build_history_report(spark, dump_files[1], dump_files[2], settings)
    filtered = report.filter(col("question").isin("Q6", "Q8", "Q9", "Q11"))
    assert set(rows(filtered)) == {("Q6", "ann", 3), ("Q8", "", 1), ("Q11", "", 0)}


@pytest.mark.parametrize(("zone", "year"), [("UTC", 2013), ("Europe/Berlin", 2014)])
def test_time_zone_determines_edit_year_at_year_boundary(spark, tmp_path, zone, year):
    page = page_xml(1, "Fireworks", revision_xml(11, "2013-12-31T23:30:00Z", "ann"))
    dump = write_file(tmp_path / "a.xml", dump_xml(page))
    report = reports.build_history_report(
        spark, dump, dump, reports.ReportSettings("ann", zone=zone)
    )
    expected = {("Q3", str(year), 1), ("Q7", str(year), 1)}
    expected |= {("Q8", "", int(year == 2014)), ("Q11", "", int(year == 2013))}
    expected |= {("Q9", "ann", 1)} if year == 2013 else set()
    assert {
        row for row in rows(report) if row[0] in ("Q3", "Q7", "Q8", "Q9", "Q11")
    } == expected
    assert rows(reports.build_year_report(spark, dump, dump, "ann", zone)) == [
        (year, 1, 1, 1, 1, 1)
    ]

    edits = articles.flatten_revisions(load_dumps(spark, {1: dump}).articles)
    assert rows(years.compute_year_totals(edits, zone=zone)) == [(year, 1, 1)]
    assert rows(years.compute_totals_for_year(edits, year, zone)) == [(year, 1, 1)]
    assert rows(
        years.count_contributor_revisions_in_year(edits, "ann", year, zone=zone)
    ) == [("ann", 1)]
    unioned = compare.union_sides(edits, edits)
    assert rows(compare.count_common_contributors(unioned, year, zone)) == [(1, 1, 1)]


def test_history_report_on_dumps_without_pages(spark, tmp_path):
    empty_dump = write_file(tmp_path / "a.xml", dump_xml())
    report = reports.build_history_report(
        spark, empty_dump, empty_dump, reports.ReportSettings("ann")
    )
    expected = Counter(
        (q, 0) for q in ("Q1", "Q1", "Q2", "Q2", "Q4", "Q8", "Q10", "Q11")
    )
    assert to_row_multiset(report.drop("item")) == expected


def test_top_contributors_per_dump(spark, dump_files):
    top = sorted(rows(reports.get_top_contributors_per_dump(spark, dump_files, k=2)))
    assert top == [(1, 1, "ann", 3), (1, 2, "007", 2), (2, 1, "", 1), (2, 2, "007", 1)]


def test_compare_dumps(spark, dump_files):
    common = reports.compare_dumps(spark, dump_files[1], dump_files[2], 2013)
    assert sorted(rows(common)) == [
        ("", 1, 1, False),
        ("007", 2, 1, False),
        ("ann", 3, 1, True),
    ]


def test_article_operators_without_grouping(loaded):
    first_dump = loaded.filter("dump_no = 1")
    assert rows(articles.compute_totals(first_dump, by=())) == [(7, 3, 6, 4)]
    assert rows(articles.compute_totals(first_dump.limit(0), by=())) == [(0, 0, 0, 0)]
    creation_counts = sorted(rows(articles.count_by_creation_year(first_dump, by=())))
    assert creation_counts == [(2012, 0, 1), (2013, 2, 2), (2014, 1, 0)]
    active_counts = rows(
        articles.count_active_articles(first_dump, [3, 4], [2, 3], by=())
    )
    assert active_counts == [(3, 2, 2), (3, 3, 1), (4, 2, 0), (4, 3, 0)]


def test_single_year_counts(sides):
    assert rows(years.compute_totals_for_year(sides[0], 2014)) == [(2014, 3, 3)]
    assert rows(years.compute_totals_for_year(sides[0], 1999)) == [(1999, 0, 0)]
    assert rows(years.count_contributor_revisions_in_year(sides[0], "ann", 2014)) == []
    assert rows(years.count_contributor_revisions_in_year(sides[0], "", 2014)) == [
        ("", 1)
    ]


def test_count_maps_round_trip(sides):
    counts = years.count_revisions_per_contributor_year(sides[0])
    assert years.build_count_maps(counts).filter("year = 2013").first().counts == {
        "007": 1,
        "ann": 2,
    }
    maps = years.build_count_maps(counts, max_entries=2)
    assert maps.filter("year = 2014").count() == 2
    assert to_row_multiset(years.explode_map_entries(maps)) == to_row_multiset(counts)
    assert to_row_multiset(years.explode_map_keys(maps)) == to_row_multiset(
        counts.drop("n_revisions")
    )


def test_cogroup_keeps_unmatched_contributors(sides):
    cogrouped = compare.cogroup_by_contributor(compare.union_sides(*sides))
    sizes = cogrouped.select(
        "contributor", size("left_revisions"), size("right_revisions")
    )
    expected = [
        ("", 1, 1),
        ("007", 2, 1),
        ("192.0.2.1", 1, 0),
        ("Ann", 0, 1),
        ("ann", 3, 1),
    ]
    assert sorted(rows(sizes)) == expected


def test_common_contributor_operators_are_consistent(sides):
    expected = Counter([("", 1, 1), ("007", 2, 1), ("ann", 3, 1)])
    unioned = compare.union_sides(*sides)
    assert (
        to_row_multiset(compare.common_contributors(unioned, 2013).drop("both_in_year"))
        == expected
    )
    assert (
        to_row_multiset(compare.filter_cogrouped(unioned, measures.any_revision()))
        == expected
    )
    assert rows(compare.count_common_contributors(unioned)) == [(4, 4, 3)]
    assert rows(compare.filter_cogrouped(unioned, measures.any_revision_in(2013))) == [
        ("ann", 3, 1)
    ]
    assert rows(compare.count_common_contributors(unioned, 2013)) == [(2, 3, 1)]
