"""Tests for token budget allocation (against a recursive reference) and document sampling."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from revloom.llm import queries, settings
from revloom.llm.mixing import LEVELS, MixtureConfig, apply_mixture, plan_mixture
from tests.llm.corpus import (
    create_df,
    read_stored_rows,
    encode_text,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, rows

TOKEN_COUNTS_SCHEMA = (
    "doc_id bigint, domain string, lang string, source string, n_tokens bigint"
)


def compute_expected_leaf_budgets(sizes, config):
    """Allocate by weight, cap each child at its available tokens, and redistribute the excess."""

    def get_weight(path):
        level_weights = config.weights.get(LEVELS[len(path) - 1], {})
        return level_weights.get(path, level_weights.get(path[-1], 1))

    def get_children(path):
        child_paths = {
            leaf[: len(path) + 1] for leaf in sizes if leaf[: len(path)] == path
        }
        return {child for child in child_paths if get_weight(child)}

    def get_capacity(path):
        if path in sizes:
            return sizes[path] * config.max_epochs
        return sum(map(get_capacity, get_children(path)))

    def allocate(path, budget):
        if path in sizes:
            budgets[path] = budget
            return
        children = sorted(
            get_children(path),
            key=lambda child: get_capacity(child) / get_weight(child),
        )
        for i, child in enumerate(children):
            allocation = min(
                get_capacity(child),
                budget * get_weight(child) / sum(map(get_weight, children[i:])),
            )
            allocate(child, allocation)
            budget -= allocation

    budgets = dict.fromkeys(sizes, 0)
    allocate(
        (), sum(sizes.values()) if config.total_tokens is None else config.total_tokens
    )
    return budgets


def sum_by_leaf(df, column):
    totals_df = df.groupBy(*LEVELS).agg(F.sum(column))
    return {tuple(leaf): total for *leaf, total in rows(totals_df)}


def create_one_document_per_leaf(spark, sizes):
    return create_df(
        spark,
        [(i, *leaf, n) for i, (leaf, n) in enumerate(sizes.items())],
        TOKEN_COUNTS_SCHEMA,
    )


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    sizes_and_budgets = {
        ("web", "en", "small"): (50, 50),
        ("web", "en", "large"): (900, 250),
        ("web", "de", "any"): (900, 300),
        ("books", "en", "a"): (40, 40),
        ("books", "en", "b"): (60, 60),
        ("books", "de", "any"): (300, 300),
    }
    docs_df = create_one_document_per_leaf(
        spark, {leaf: n for leaf, (n, _) in sizes_and_budgets.items()}
    )
    plan_df = plan_mixture(docs_df, MixtureConfig(total_tokens=1_000, max_epochs=1))
    assert sum_by_leaf(plan_df, "budget") == {
        leaf: n for leaf, (_, n) in sizes_and_budgets.items()
    }


@pytest.mark.parametrize("total", [None, 10**15])
def test_budgets_match_reference_for_wide_hierarchy(spark, at_scale, total):
    rng = random.Random(4)
    leaves = [(rng.choice("abcd"), rng.choice("xxxyz"), f"s{i}") for i in range(60)]
    sizes = {
        leaf: int(rng.paretovariate(0.6)) * rng.choice([0, 90, 700]) for leaf in leaves
    }
    weights = {
        "domain": {"a": 5, "d": 0},
        "lang": {"x": 3, ("b", "x"): 0.5},
        "source": {"s1": 0},
    }
    config = MixtureConfig(weights, total, max_epochs=3)
    plan_df = plan_mixture(create_one_document_per_leaf(spark, sizes), config)
    assert sum_by_leaf(plan_df, "budget") == pytest.approx(
        compute_expected_leaf_budgets(sizes, config), abs=0.51
    )


def test_leaf_samples_full_epochs_then_prefix_of_next_epoch(spark, at_scale):
    records = [
        (i, "web", "en", "hot" if i % 4 else "scarce", 1 + i % 19) for i in range(800)
    ]
    docs_df = create_df(spark, records, TOKEN_COUNTS_SCHEMA)
    config = MixtureConfig({"source": {"scarce": 2}}, seed=7)
    plan_df = plan_mixture(docs_df, config)
    mixed_df = apply_mixture(docs_df, plan_df)
    assert sum_by_leaf(mixed_df, "n_tokens") == pytest.approx(
        sum_by_leaf(plan_df, "budget"), abs=19 / 2
    )

    def collect_ids_by_epoch(df):
        ids_by_epoch = defaultdict(list)
        for *key, _, doc_id in sorted(
            rows(df.select("source", "epoch", "draw", "doc_id"))
        ):
            ids_by_epoch[tuple(key)].append(doc_id)
        return ids_by_epoch

    def resample(**overrides):
        other_plan_df = plan_mixture(docs_df.coalesce(1), replace(config, **overrides))
        return collect_ids_by_epoch(apply_mixture(docs_df, other_plan_df))

    sampled = collect_ids_by_epoch(mixed_df)
    full_epochs = resample(total_tokens=10**9)
    assert all(ids == full_epochs[key][: len(ids)] for key, ids in sampled.items())
    is_full_epoch = {key: ids == full_epochs[key] for key, ids in sampled.items()}
    assert is_full_epoch == {
        ("hot", 0): False,
        **{("scarce", n): n < 2 for n in range(3)},
    }
    assert sampled["scarce", 0] != sampled["scarce", 1]
    assert set(resample(seed=8)["hot", 0]) != set(sampled["hot", 0])


def test_handles_edge_case_rows(spark):
    included_rows = [
        (None, None, None, None, 5),
        (1, "", "", "", None),
        (2, None, "", None, -3),
    ]
    included_rows += [(3, "web", "en", "a", 10**12)] * 3
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            [*included_rows, (4, "web", "en", "no tokens", 0)],
            TOKEN_COUNTS_SCHEMA,
        )
    )
    mixed_df = apply_mixture(
        docs_df, plan_mixture(docs_df, MixtureConfig(total_tokens=10**14, max_epochs=2))
    )
    assert mixed_df.columns == docs_df.columns
    actual_df = mixed_df.select("doc_id", *LEVELS, "n_tokens", "epoch", "budget")
    assert to_row_multiset(actual_df) == Counter(
        (*row, epoch, "mine") for row in included_rows for epoch in (0, 1)
    )


@pytest.mark.parametrize(
    "options",
    [{"weights": {"topic": {}}}, {"weights": {"lang": {"en": -1}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        MixtureConfig(**options)


def test_query_meets_budgets_on_sample_data(spark, sample_dir):
    domains = {
        source: name for name, sources in settings.DOMAINS.items() for source in sources
    }
    token_counts = defaultdict(list)
    for lang, source, text in read_stored_rows(
        sample_dir, "documents", "lang", "source", "text"
    ):
        token_counts[domains.get(source, "web"), lang, source].append(
            len(encode_text(text))
        )
    budgets = compute_expected_leaf_budgets(
        {leaf: sum(counts) for leaf, counts in token_counts.items()},
        settings.MIXTURE_CONFIG,
    )
    sampled_tokens = sum_by_leaf(queries.mixed_sources(spark, sample_dir), "n_tokens")
    for leaf, budget in budgets.items():
        assert (
            abs(sampled_tokens.get(leaf, 0) - budget) <= max(token_counts[leaf]) / 2 + 1
        )
