"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from revloom.queries import articles, comparisons, contributors, histories, years
from revloom.skew.sampling import MIN_SLICE_ROWS_KEY
from revloom.skew.windows import SLICE
from revloom.sources.tables import read_revisions
from tests.support import measured_work, get_physical_plan, setting


def find_plan_line(plan: str, label: str) -> str:
    return re.search(f"^{label}: .*$", plan, re.MULTILINE)[0]


def test_lookup_pushes_down_contributor_and_year_filters(spark, sample_dir):
    pushed_filters = find_plan_line(
        get_physical_plan(years.lookup_contributor_year(spark, sample_dir)),
        "PushedFilters",
    )
    for predicate in ("EqualTo(contributor", "GreaterThanOrEqual(ts", "LessThan(ts"):
        assert predicate in pushed_filters


def test_scans_prune_unused_columns(spark, sample_dir):
    flat_schema = find_plan_line(
        get_physical_plan(years.contributor_counts_per_year(spark, sample_dir)),
        "ReadSchema",
    )
    assert flat_schema.endswith("struct<contributor:string,ts:timestamp>")
    nested_schema = find_plan_line(
        get_physical_plan(articles.creation_years(spark, sample_dir)), "ReadSchema"
    )
    assert nested_schema.endswith(
        "struct<dump_no:int,revisions:array<struct<ts:timestamp>>>"
    )


@pytest.mark.parametrize(
    "query",
    [
        articles.flatten_revisions,
        articles.article_profiles,
        articles.article_ownership,
        articles.filter_active_articles,
    ],
)
def test_per_article_queries_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        years.year_totals,
        years.aggregate_by_year,
        comparisons.filter_cogrouped,
        comparisons.common_contributors_per_year,
        contributors.contributor_profiles,
    ],
)
def test_year_and_contributor_queries_use_partial_aggregation_without_collect(
    spark, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "partial_" in plan and "collect_" not in plan


@pytest.mark.parametrize(
    "query", [articles.top_articles_per_year, contributors.top_contributors_per_year]
)
def test_top_k_is_pruned_before_the_shuffle(spark, sample_dir, query):
    assert "row_number(), 3, Partial" in get_physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        contributors.edit_sessions,
        histories.audit_article_histories,
        histories.article_edit_bursts,
        histories.edit_wars,
        histories.year_end_snapshots,
    ],
)
def test_non_skewed_keys_are_shuffled_once(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count(") Exchange") == 1


@pytest.mark.parametrize(
    ("query", "n_passes"),
    [
        (comparisons.cogroup_by_contributor, 3),
        (years.group_revisions_by_year, 3),
        (comparisons.filter_cogrouped, 2),
        (comparisons.cogrouped_in_year, 1),
        (comparisons.weekend_contributors, 1),
        (comparisons.count_common_contributors, 1),
    ],
)
def test_table_scan_count_with_hot_keys(spark, sample_dir, query, n_passes):
    with setting(spark, MIN_SLICE_ROWS_KEY, "300"), measured_work(spark) as metrics:
        query(spark, sample_dir).write.format("noop").mode("append").save()
    assert (
        round(metrics.rows_read / read_revisions(spark, sample_dir).count()) == n_passes
    )


def test_hot_page_is_sorted_in_slices(spark, odd_dir, tiny_slices):
    plan = get_physical_plan(articles.nest_revisions(spark, odd_dir))
    assert re.search(rf"hashpartitioning\(dump_no#\d+, aid#\d+L, {SLICE}#", plan)
