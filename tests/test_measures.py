"""Tests for user-defined measures, and for statistics against their mathematical definitions."""

from collections import defaultdict
from itertools import pairwise
from operator import add

import pytest
from pyspark.sql import functions as F

from revloom.operators import compare, contributors, measures, years
from revloom.queries.common import read_dump_pair
from revloom.queries.comparisons import FILTER_COGROUPED_SQL
from revloom.sources.tables import read_revisions
from tests import made_up
from tests.support import assert_matches_sql, parse_utc, rows, setting


@pytest.fixture
def tiny_batches(spark, tiny_slices):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        yield


def group_by_year(revisions):
    groups = defaultdict(list)
    for ts, rid, contributor in sorted(
        rows(revisions.select("ts", "rid", "contributor"))
    ):
        groups[ts.year].append((ts, rid, contributor))
    return groups


def test_fold_processes_each_revision_once_in_order(spark, odd_dir, tiny_batches):
    revisions = read_revisions(spark, odd_dir)

    def format_batch(batch):
        return "".join(
            f"{r.ts.hour}:{r.rid}{r.contributor};" for r in batch.itertuples()
        )

    trace = measures.fold(
        format_batch, lambda left, right: left + right, str.upper, "string"
    )
    expected = {
        year: "".join(
            f"{ts.hour}:{rid}{contributor};" for ts, rid, contributor in group
        ).upper()
        for year, group in group_by_year(revisions).items()
    }
    assert dict(rows(years.aggregate_by_year(revisions, trace=trace))) == expected


def test_filter_cogrouped_accepts_fold_as_predicate(spark, odd_dir, tiny_batches):
    max_gap_seconds = 180 * 86_400

    def summarise(batch):
        within_limit = not (batch.ts.diff().dt.total_seconds() > max_gap_seconds).any()
        return batch.ts.iloc[0], batch.ts.iloc[-1], within_limit

    def merge(a, b):
        return (
            a[0],
            b[1],
            a[2] and b[2] and (b[0] - a[1]).total_seconds() <= max_gap_seconds,
        )

    no_long_gaps = measures.fold(
        summarise, merge, lambda state: state[2], "boolean", if_empty=True
    )
    filtered_df = compare.filter_cogrouped(read_dump_pair(spark, odd_dir), no_long_gaps)
    assert_matches_sql(filtered_df, odd_dir, FILTER_COGROUPED_SQL)


@pytest.mark.parametrize(
    ("test", "passing"),
    [(lambda n: n >= 600, {"busy"}), (lambda n: n <= 500, {"modest", "one-sided"})],
    ids=["at_least", "at_most"],
)
def test_python_predicate_evaluates_complete_and_empty_cogroup_sides(
    spark, tiny_batches, test, passing
):
    revision_counts = {
        "busy": (700, 600),
        "uneven": (501, 3),
        "modest": (500, 1),
        "one-sided": (0, 9),
    }
    revisions = [
        {
            "rid": rid,
            "dump_no": dump_no,
            "contributor": name,
            "ts": parse_utc("2013-01-01T00:00:00"),
        }
        for name, counts_per_dump in revision_counts.items()
        for dump_no, count in enumerate(counts_per_dump, 1)
        for rid in range(count)
    ]
    tagged_df = compare.tag_dump_sides(made_up.create_revisions_df(spark, revisions))
    size_predicate = measures.fold(len, add, test, "boolean", if_empty=test(0))
    all_rows = rows(compare.cogroup_by_contributor(tagged_df, chunk_size=50))
    matching_rows = rows(
        compare.cogroup_matching(tagged_df, size_predicate, chunk_size=50)
    )
    assert sorted(matching_rows) == sorted(row for row in all_rows if row[0] in passing)


def test_aggregate_by_year_accepts_both_columns_and_measures(spark, odd_dir):
    revisions = read_revisions(spark, odd_dir)
    result = years.aggregate_by_year(
        revisions, top=F.max("rid"), pause=measures.longest_gap()
    )
    expected = []
    for year, group in group_by_year(revisions).items():
        gaps = [int((b[0] - a[0]).total_seconds()) for a, b in pairwise(group)]
        expected.append((year, max(rid for _, rid, _ in group), max(gaps, default=0)))
    assert sorted(rows(result)) == expected


def test_gini_matches_pairwise_mean_difference_definition(spark, odd_dir):
    revisions = read_revisions(spark, odd_dir)
    actual = dict(
        rows(contributors.compute_edit_concentration(revisions).select("year", "gini"))
    )
    for year, group in group_by_year(revisions.filter("contributor != ''")).items():
        names = [name for _, _, name in group]
        counts = [names.count(name) for name in set(names)]
        abs_diff_sum = sum(abs(a - b) for a in counts for b in counts)
        assert actual[year] == pytest.approx(
            abs_diff_sum / (2 * len(counts) * len(names))
        )
