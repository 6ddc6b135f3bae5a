"""Test suffix sorting and repeated-passage removal against brute force."""

import hashlib
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from revloom.llm import queries
from revloom.llm.phrases import PhraseSplitter, winnow
from revloom.llm.repeated_passages import remove_repeated_passages
from revloom.llm.suffix_sort import SYMBOL_DTYPE, rank_suffixes
from revloom.llm.tables import read_table
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    prose,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, rows

small_alphabet_bytes = st.text("ab\0", min_size=16, max_size=120).map(str.encode)


def remove_repeats_brute_force(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    ngrams_by_doc = [
        [data[i : i + window] for i in range(len(data) - window + 1)]
        for data in encoded
    ]
    counts = Counter(ngram for doc_ngrams in ngrams_by_doc for ngram in doc_ngrams)
    for data, doc_ngrams in zip(encoded, ngrams_by_doc, strict=True):
        keep_mask = bytearray([1]) * len(data)
        for start, ngram in enumerate(doc_ngrams):
            if counts[ngram] > 1:
                keep_mask[start : start + window] = bytes(window)
        yield tuple(run.span() for run in re.finditer(b"\0+", keep_mask)), bytes(
            compress(data, keep_mask)
        )


def assert_matches_brute_force(docs_df, texts, window, **options):
    result_df = remove_repeated_passages(docs_df, window, **options)
    expected = [
        (text, *deduped)
        for text, deduped in zip(
            texts, remove_repeats_brute_force(texts, window), strict=True
        )
    ]
    assert to_row_multiset(
        result_df.select("text", "removed_spans", "kept_bytes")
    ) == Counter(expected)
    return result_df


@given(small_alphabet_bytes)
def test_winnowing_never_filters_out_duplicate_windows(data):
    starts, ends, fingerprints, recurs = winnow(np.frombuffer(data, np.uint8), 8)
    windows = [data[i : i + 8] for i in range(len(data) - 7)]
    run_ids = np.repeat(np.arange(len(starts)), ends - starts - 7)
    for window, run_id in zip(windows, run_ids, strict=True):
        is_candidate = (
            recurs[run_id] or (fingerprints == fingerprints[run_id]).sum() > 1
        )
        assert is_candidate or windows.count(window) == 1


@given(small_alphabet_bytes)
def test_phrase_key_order_matches_lexicographic_suffix_order(data):
    splitter = PhraseSplitter(window=16)
    boundaries = splitter.cuts(data)
    assert np.diff(boundaries, prepend=-1).max() <= splitter.longest
    keys = splitter.keys(data, boundaries).tolist()
    suffix_array = sorted(range(len(keys)), key=lambda i: keys[i:])
    suffixes = [data[boundaries[i] :].ljust(len(data), b"\0") for i in suffix_array]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize("depth", [10, 150])
def test_ranks_suffixes_globally_across_shards(spark, depth):
    rng = random.Random(1)
    strings = [
        rng.choices([1, 2], [9, 1], k=length) for length in (1, 2, 3, 4, 89, 90, 91)
    ]
    strings += [[1] * 100, [1, 2, 1] * 40, strings[-1]]
    shards = [
        (shard_id, np.array(string, SYMBOL_DTYPE).tobytes())
        for shard_id, string in enumerate(strings)
    ]
    shards_df = create_df(spark, shards, "shard bigint, symbols binary")
    ranks = rank_suffixes(shards_df, sum(map(len, strings)), depth, bucket_size=40)
    ranked = sorted(
        (rank, tuple(strings[shard_id][offset : offset + depth]))
        for shard_id, rank_bytes in rows(ranks.rows)
        for offset, rank in enumerate(np.frombuffer(rank_bytes, SYMBOL_DTYPE).tolist())
    )
    prefixes = [prefix for _, prefix in ranked]
    assert len(prefixes) == sum(map(len, strings)) and prefixes == sorted(prefixes)
    assert len(set(ranked)) == len(dict(ranked))


def test_detects_dense_repeats_across_many_buckets(spark, at_scale):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab\0é", [12, 5, 1, 1], k=rng.randrange(90)))
        for _ in range(80)
    ]
    texts += [
        f"{prose(3, seed)} one passage in a third of all rows {seed}"
        for seed in range(40)
    ]
    assert_matches_brute_force(
        create_documents_df(spark, texts), texts, 14, bucket_size=25
    )


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    at_threshold = prose(90, 1).encode("ascii", "ignore").decode()[:200]
    below_threshold = "x" + "yz" * 99
    duplicate, passage = prose(80, 2), prose(50, 3)
    texts = [
        *(None, "", "short", "short", duplicate, duplicate, f"{duplicate} and more"),
        *(
            f"<{at_threshold}>",
            f"[{at_threshold}]",
            at_threshold,
            f"<{below_threshold}>",
            f"[{below_threshold}]",
        ),
        *("a" * 200, "b" * 201, "né " * 300, f"1{passage}2{passage}3"),
        *(f"é{passage[::-1]}è", f"©{passage[::-1]}é"),
        # The third text would match the first two if matches could span document boundaries.
        *(prose(40, 4), prose(40, 5), prose(40, 4)[-110:] + prose(40, 5)[:110]),
        prose(100_000, 6) + " " + prose(99_000, 6),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None, 1] * (len(texts) // 2))
    )
    result_df = assert_matches_brute_force(docs_df, texts, 200)
    assert result_df.columns == [*docs_df.columns, "removed_spans", "kept_bytes"]


@pytest.mark.parametrize("texts", [[], [prose(100, 1), None]])
def test_tables_without_repeats(spark, texts):
    assert_matches_brute_force(create_documents_df(spark, texts), texts, 200)


def test_query_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *rows(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, remove_repeats_brute_force(texts, 200), strict=True
        )
        for n_bytes in [len((text or "").encode())]
    ]
    assert to_row_multiset(queries.repeated_passages(spark, sample_dir)) == Counter(
        expected
    )
