"""Tests that sketches stay within their error bounds, even when input exceeds their capacity."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from revloom.plans import summaries
from revloom.queries import estimates
from revloom.queries.sql_parts import REVISION_ROWS
from revloom.queries.comparisons import COMMON_CONTRIBUTORS_PER_YEAR_SQL
from revloom.sources.tables import read_revisions
from tests import made_up
from tests.support import parse_utc, to_row_multiset, rows, run_sql


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory):
    """Write far more contributors than a sketch can hold, some near the heavy-hitter threshold."""
    heavy_hitter_counts = {"above": 2_001, "between": 1_400, "below": 999, None: 5_000}
    names = [name for name, n in heavy_hitter_counts.items() for _ in range(n)]
    names += [f"user{i % 120_001}" for i in range(200_000 - len(names))]
    revisions = [
        {"rid": i, "dump_no": 1 + i % 2, "aid": i % 5, "contributor": name}
        | {"ts": parse_utc("2012-06-01T00:00:00") + timedelta(seconds=i * i // 1_000)}
        for i, name in enumerate(names)
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("crowd"), revisions=revisions)


@pytest.fixture(params=["odd_dir", "sample_dir", "crowd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_contributor_rollup(spark, data_dir):
    sql = f"""SELECT dump_no, year, count(DISTINCT contributor) FROM {REVISION_ROWS}
        GROUP BY CUBE (dump_no, year)"""
    exact = {(dump_no, year): n for dump_no, year, n in rows(run_sql(data_dir, sql))}
    estimated = rows(estimates.approx_contributor_rollup(spark, data_dir))
    assert len(estimated) == len(exact)
    assert {row[:2]: row[2] for row in estimated} == pytest.approx(
        exact, rel=0.03, abs=0
    )


def test_stored_sketches_update_incrementally_and_ignore_duplicates(
    spark, odd_dir, store
):
    revisions = read_revisions(spark, odd_dir)
    for predicate in ("aid <= 8", "aid >= 8"):
        summaries.store_contributor_sketches(revisions.filter(predicate), store)
    expected_df = estimates.approx_contributor_rollup(spark, odd_dir)
    assert to_row_multiset(summaries.estimate_contributors(store)) == to_row_multiset(
        expected_df
    )


def test_common_contributors(spark, data_dir):
    exact = rows(run_sql(data_dir, COMMON_CONTRIBUTORS_PER_YEAR_SQL))
    estimated = {
        row[0]: row[1:]
        for row in rows(estimates.approx_common_contributors(spark, data_dir))
    }
    assert len(estimated) == len(exact)
    for year, n_left, n_right, n_intersection in exact:
        n_union = n_left + n_right - n_intersection
        assert estimated[year] == pytest.approx(
            (n_union, n_intersection), abs=0.03 * n_union
        )


def test_heavy_contributors(spark, data_dir):
    sql = f"SELECT contributor, count(*) FROM {REVISION_ROWS} GROUP BY contributor"
    exact = dict(rows(run_sql(data_dir, sql)))
    total = sum(exact.values())
    estimated = dict(rows(estimates.approx_heavy_contributors(spark, data_dir)))
    assert {name for name, n in exact.items() if n > 0.01 * total} <= set(estimated)
    for name, estimate in estimated.items():
        assert (
            exact[name] >= 0.005 * total
            and abs(estimate - exact[name]) <= 0.001 * total
        )


def test_edit_gap_quantiles(spark, data_dir, tiny_slices):
    sql = f"""SELECT year, (epoch_us(ts) - lag(epoch_us(ts)) OVER article) // 1000000 AS gap
        FROM (SELECT DISTINCT aid, rid, ts, year FROM {REVISION_ROWS})
        WINDOW article AS (PARTITION BY aid ORDER BY ts, rid) QUALIFY gap >= 0 ORDER BY gap"""
    gaps = defaultdict(list)
    for year, gap in rows(run_sql(data_dir, sql)):
        gaps[year].append(gap)
    estimated = rows(estimates.approx_edit_gap_quantiles(spark, data_dir))
    assert len(estimated) == 5 * len(gaps)
    for year, percentile, n_gaps, gap in estimated:
        min_rank = bisect_left(gaps[year], gap) + 1
        max_rank = bisect_right(gaps[year], gap)
        tolerance = 0.002 * n_gaps + 1
        assert n_gaps == len(gaps[year]) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile / 100 * n_gaps <= max_rank + tolerance
