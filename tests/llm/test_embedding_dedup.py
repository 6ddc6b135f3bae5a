"""Tests for embedding deduplication against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from revloom.llm import queries
from revloom.llm.embedding_dedup import HyperplaneTables, group_similar_vectors
from tests.llm.corpus import (
    create_df,
    compute_component_ids,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import to_row_multiset

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def deduplicate_brute_force(records):
    ids, vectors, labels = map(np.array, zip(*records))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    group_ids = compute_component_ids(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return Counter(
        (vec_id, n, group_ids[vec_id], group_ids[vec_id] == vec_id)
        for vec_id, n in degrees
    )


def at_angle(angle, n_dims=16):
    return [math.cos(angle), math.sin(angle), *[0.0] * (n_dims - 2)]


@pytest.mark.parametrize("n_vectors", [0, 1_000, 10**11])
@pytest.mark.parametrize("min_cosine", [0.5, 0.98, 1.0])
def test_lsh_table_count_meets_target_miss_rate(n_vectors, min_cosine):
    tables = HyperplaneTables.for_corpus(n_vectors, min_cosine, miss_rate=1e-6)
    collision_probability = (1 - math.acos(min_cosine) / math.pi) ** tables.n_bits
    assert (
        1 - collision_probability
    ) ** tables.n_tables <= 1e-6 and tables.n_tables < 300


def test_groups_dense_cluster_duplicates_and_chain_at_threshold(spark, at_scale):
    rng = np.random.default_rng(1)
    max_angle = math.acos(0.98)
    cluster = (np.ones(16) + rng.normal(0, 0.15, (150, 16))).tolist()
    chain_angles = np.cumsum(
        [max_angle + (1e-9 if step % 6 == 0 else -1e-9) for step in range(20)]
    )
    random_vectors = rng.normal(size=(50, 16)).tolist()
    vectors = [
        *cluster,
        *[cluster[0]] * 100,
        *map(at_angle, chain_angles),
        *random_vectors,
    ]
    records = [
        (500 - i, vector, int(i % 10 == 3 and i < 250))
        for i, vector in enumerate(vectors)
    ]
    groups_df = group_similar_vectors(
        create_df(spark, records, VECTORS_SCHEMA), block_size=16
    )
    assert to_row_multiset(groups_df) == deduplicate_brute_force(records)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singletons += [
        (7, [1.0, 1.0], None),
        (8, [1.0, 1.0], None),
        (9, [1.0, 1.0, 0.0], 1),
    ]
    duplicates = [
        (2, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
        *[(1, [1.0, 1.0], 1)] * 2,
    ]
    groups_df = group_similar_vectors(
        with_conflicting_columns(
            create_df(spark, singletons + duplicates, VECTORS_SCHEMA)
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
    expected += [(vec_id, 3, 1, vec_id == 1) for vec_id, *_ in duplicates]
    assert to_row_multiset(groups_df) == Counter(expected)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = deduplicate_brute_force(
        read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert to_row_multiset(queries.embedding_groups(spark, sample_dir)) == expected
