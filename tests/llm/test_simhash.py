"""Test SimHash fingerprints, covering masks and near-duplicate grouping against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from revloom.llm import queries
from revloom.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    group_near_duplicates,
    simhash,
)
from revloom.sources.scratch import snapshot
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    compute_component_ids,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_row_multiset, measured_work, rows, setting


def compute_expected_fingerprint(text, length=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + length]).encode(), 42) for i in starts
    ]
    set_bit_counts = [
        column.count("1") for column in zip(*(f"{value:064b}" for value in hashes))
    ]
    return sum(
        1 << bit
        for bit, n in enumerate(reversed(set_bit_counts))
        if 2 * n > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (left_id, right_id)
        for (left_id, left_hash), (right_id, right_hash) in combinations(
            fingerprints.items(), 2
        )
        if ((left_hash ^ right_hash) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("length", [1, 3])
def test_fingerprints_match_reference_implementation(spark, length):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "a b c d",
        "a\x0bb\x0cc\rd",
        "É É\xa0É\x1c x\0",
    ]
    texts += ["again " * 9 + "and again", prose(70_000, 1)]
    actual = rows(
        create_documents_df(spark, texts).select("text", simhash("text", length))
    )
    assert {text: fingerprint % 2**64 for text, fingerprint in actual} == {
        text: compute_expected_fingerprint(text, length) for text in texts
    }


def test_masks_cover_every_three_bit_difference():
    masks = covering_masks(3)
    assert len(masks) == 15 and min((mask % 2**64).bit_count() for mask in masks) >= 32
    for bits in combinations(range(64), 3):
        diff_bits = sum(1 << bit for bit in bits)
        assert any(mask & diff_bits == 0 for mask in masks)


@given(st.integers(-(2**63), 2**63 - 1), st.sets(st.integers(0, 63), max_size=4))
def test_refined_masks_cover_differences_outside_shared_bits(shared_bits, bits):
    diff_bits = sum(1 << bit for bit in bits) & ~shared_bits
    masks = covering_masks(4, shared_bits)
    assert any(mask & diff_bits == 0 for mask in masks)
    assert all(mask & shared_bits == shared_bits for mask in masks)


def test_oversized_buckets_preserve_connected_components(spark, at_scale):
    rng = random.Random(3)
    bit_positions = (rng.sample(range(63), rng.randint(2, 4)) for _ in range(300))
    flip_masks = (sum(1 << bit for bit in bits) for bits in bit_positions)
    fingerprints = {-(2**62) ^ flip_mask for flip_mask in flip_masks}
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = rows(link_fingerprints(fingerprints_df, max_distance=3, bucket_size=12))
    expected = compute_component_ids(
        fingerprints,
        find_pairs_within_distance(dict(zip(fingerprints, fingerprints)), 3),
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert compute_component_ids(fingerprints, edges) == expected


def test_groups_and_deduplicates_edge_case_rows(spark, at_scale):
    base_text = prose(300, 1)
    duplicate_text = prose(50, 2)
    null_id_text = prose(50, 3)
    variants = [f"{base_text} {prose(n_words, 4)}" for n_words in range(40)]
    near_duplicate = next(
        t
        for t in variants
        if (
            compute_expected_fingerprint(t) ^ compute_expected_fingerprint(base_text)
        ).bit_count()
        == 3
    )
    records = [
        *[
            (7, base_text),
            (5, near_duplicate),
            (None, base_text.upper().replace("É", "é").replace("Ñ", "ñ")),
        ],
        *[(9, None), (8, ""), (None, " \n")],
        *[(7, duplicate_text)] * 12,
        (None, null_id_text),
    ]
    ids, texts = zip(*records)
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, ids))
    groups_df = group_near_duplicates(docs_df).select("doc_id", "component_id")
    assert to_row_multiset(groups_df) == Counter(
        zip(ids, [5] * 3 + [8] * 3 + [7] * 12 + [None])
    )

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(5, near_duplicate), (8, ""), (7, duplicate_text), (None, null_id_text)]
    assert to_row_multiset(deduped_df.select("doc_id", "text")) == Counter(expected)


def test_drop_near_duplicates_shuffles_texts_once(spark):
    docs_df = snapshot(
        create_documents_df(spark, [prose(30, seed % 380) for seed in range(400)]),
        "docs",
    ).rows
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        deduped_df = drop_near_duplicates(docs_df)
        with measured_work(spark) as metrics:
            assert sorted(row[0] for row in rows(deduped_df)) == list(range(380))
    assert metrics.rows_shuffled == 400 + 20


def test_query_on_sample_data(spark, sample_dir):
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {
        doc_id: compute_expected_fingerprint(text) for doc_id, text in texts
    }
    component_ids = compute_component_ids(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    assert len(set(component_ids.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert to_row_multiset(queries.simhash_groups(spark, sample_dir)) == Counter(
        expected
    )
