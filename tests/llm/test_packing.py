"""Tests that token IDs match the tokenizer and packing is complete, contiguous and efficient."""

import math
import zlib
from collections import Counter
from itertools import batched, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revloom.llm import queries
from revloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from revloom.llm.packing_plan import enumerate_patterns, fit_repeats, plan_sequences
from revloom.llm.tokens import DEFAULT_VOCABULARY, ID_TYPE, CachingEncoder, Vocabulary
from tests.llm.corpus import (
    assert_contiguous_packing,
    create_documents_df,
    create_df,
    prose,
    read_stored_rows,
    encode_text,
    tokenizer,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, rows


def compute_expected_chunks(documents, capacity):
    return [
        (
            doc_id,
            chunk_index,
            chunk_index * capacity,
            len(ids),
            np.array(ids, ID_TYPE).tobytes(),
        )
        for doc_id, text in documents
        for chunk_index, ids in enumerate(batched([*encode_text(text), 0], capacity))
    ]


def validate_and_count_sequences(histogram, capacity):
    """Assert that the plan has exactly one slot per chunk, and return its sequence count."""
    slot_counts = Counter()
    patterns = plan_sequences(histogram, capacity)
    for lengths, repeats in patterns:
        assert 0 < sum(lengths) <= capacity and repeats > 0
        slot_counts.update(
            {length: n * repeats for length, n in Counter(lengths).items()}
        )
    assert slot_counts == Counter(histogram)
    return sum(pattern.repeats for pattern in patterns)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    encoder = CachingEncoder(tokenizer(name).to_str(), max_known_bytes=300)
    edge_cases = st.sampled_from(
        [*" \n\t\x0b\x1c\x85\xa0\u0301'Σ1a.", "<|endoftext|>", "'s", "word"]
    )
    texts = st.lists(edge_cases | st.characters(codec="utf-8")).map("".join)

    @settings(deadline=None, derandomize=True)
    @given(st.lists(texts, min_size=1))
    def assert_ids_match(batch):
        actual = encoder.encode(pa.array(batch)).to_pylist()
        expected = [encode_text(text, name) for text in batch]
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == expected

    assert_ids_match()


def test_enumerates_all_patterns_of_up_to_three_lengths():
    triples = combinations_with_replacement(range(13, -1, -1), 3)
    expected = [list(triple) for triple in triples if sum(triple) == 13]
    assert sorted(enumerate_patterns(13).tolist()) == sorted(expected)


@pytest.mark.parametrize("seed", range(3))
def test_fit_repeats_satisfies_nnls_optimality_conditions(seed):
    patterns = enumerate_patterns(32)
    histogram = np.random.default_rng(seed).integers(0, 900, 33)
    matrix = np.array(
        [np.bincount(pattern, minlength=33)[1:] for pattern in patterns]
    ).T
    repeats = fit_repeats(patterns, histogram.astype(float))
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-3
        and abs(neg_gradient[repeats > 0]).max() < 1e-3
    )


@settings(deadline=None, derandomize=True, max_examples=40)
@given(st.data(), st.sampled_from([1, 2, 7, 64, 300]))
def test_every_chunk_has_exactly_one_slot(data, capacity):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(0, 10**12))
    )
    assert validate_and_count_sequences(histogram, capacity) <= sum(histogram.values())


def test_planner_finds_perfect_packing_that_best_fit_misses():
    """Best-fit decreasing pairs the length-8 chunks together and needs a sixth more sequences."""
    assert validate_and_count_sequences({8: 6_000, 6: 12_000}, capacity=20) == 6_000


def test_packs_billions_of_chunks_with_minimal_padding():
    lengths = np.random.default_rng(1).lognormal(6, 1, 200_000).astype(int) % 2048 + 1
    histogram = {length: n * 50_000 for length, n in Counter(lengths.tolist()).items()}
    assert (
        validate_and_count_sequences(histogram, 2048)
        < 1.002 * 50_000 * lengths.sum() / 2048
    )


def test_edge_case_documents_round_trip_through_packing(spark, at_scale):
    texts = [
        None,
        "",
        "a " * 30,
        "a " * 31,
        "a " * 32,
        "a " * 63,
        "😀 é",
        prose(2_000, 1),
    ]
    records = [
        *enumerate(texts),
        (None, "no id"),
        (2, "same id"),
        *[(9, "the same row")] * 150,
    ]
    doc_ids, texts = zip(*records)
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, doc_ids))
    chunks_df = chunk_documents(docs_df, Vocabulary(spark), capacity=32)
    packed_df = pack_chunks(with_conflicting_columns(chunks_df), capacity=32)
    assert to_row_multiset(packed_df.select(chunks_df.columns)) == Counter(
        compute_expected_chunks(records, 32)
    )
    assert rows(packed_df.select("rank", "run", "draw").distinct()) == [("mine",) * 3]

    sequences = dict(rows(assemble_sequences(packed_df).select("sequence_id", "ids")))
    assert len(sequences) == assert_contiguous_packing(packed_df, 32)
    for sequence_id, offset, token_bytes in rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id].startswith(token_bytes, offset * ID_TYPE.itemsize)


@pytest.mark.parametrize("length", [None, 9])
def test_rejects_invalid_chunk_length(spark, length):
    chunks_df = create_df(
        spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="from 1 to 8 tokens"):
        pack_chunks(chunks_df, capacity=8)


def test_query_packs_sample_data_near_optimally(spark, sample_dir):
    expected = compute_expected_chunks(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    packed_df = queries.packed_pieces(spark, sample_dir)
    actual_df = packed_df.select("doc_id", "piece", "start", "length", "ids_crc32")
    assert to_row_multiset(actual_df) == Counter(
        (*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in expected
    )
    min_sequences = math.ceil(sum(chunk[3] for chunk in expected) / 2048)
    assert assert_contiguous_packing(packed_df, 2048) <= min_sequences + 1
