"""Test quality metrics against brute force, and per-group thresholds. Junk text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from revloom.llm import queries
from revloom.llm.quality_rules import (
    compute_group_thresholds,
    apply_quality_rules,
    compute_document_metrics,
    merge_sketches,
    sketch_signals,
)
from tests.llm.corpus import (
    PYTHON_PLAN_MARKERS,
    create_documents_df,
    create_df,
    junk,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_row_multiset, measured_work, rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def create_documents_with_sources(spark, records):
    records_with_ids = [(doc_id, *record) for doc_id, record in enumerate(records)]
    return create_df(
        spark,
        records_with_ids,
        "doc_id bigint, lang string, source string, text string",
    )


def generate_tabular_text(seed):
    return " | ".join(prose(40, seed).split())


def test_counts_match_brute_force_on_edge_case_texts(spark):
    phrase = "a b c d e"
    filler = [f"w{i}" for i in range(40)]
    texts = [
        *(
            None,
            "",
            "\n \n \n",
            "x " * 5,
            "x " * 6,
            "a\nb\na\na \n\na",
            "😀\xa0é\x0b#<\x85>\0",
        ),
        *(" ".join(filler[:n]) for n in (9, 10)),
        *(" ".join([phrase, *filler[:n], phrase]) for n in (39, 40)),
        prose(60_000, 1) + " " + prose(500, 1),
    ] * 2
    ids = [None, 1] * (len(texts) // 2)
    verdicts_df = apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, texts, ids))
    )
    expected = [
        (doc_id, *compute_expected_base_counts(text))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    assert to_row_multiset(verdicts_df.select("doc_id", *COUNT_COLUMNS)) == Counter(
        expected
    )
    assert verdicts_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_applies_per_group_thresholds_to_identical_text(spark, at_scale):
    baseline = [("en", "news", prose(40, seed)) for seed in range(120)]
    baseline += [("de", "tables", generate_tabular_text(seed)) for seed in range(25)]
    # The last three groups are too small, so they fall back to language or corpus thresholds.
    expected_kept = {("en", "news"): False, ("de", "tables"): True}
    expected_kept |= {("en", "rare"): False, ("de", None): True, (None, None): False}
    docs_df = create_documents_with_sources(
        spark,
        [(*group, generate_tabular_text(99)) for group in expected_kept] + baseline,
    )
    actual = sorted(
        rows(apply_quality_rules(docs_df, min_group_docs=20).select("doc_id", "kept"))
    )
    assert [kept for _, kept in actual] == [
        *expected_kept.values(),
        *[True] * len(baseline),
    ]


def test_historical_sketches_set_thresholds_for_new_documents(spark):
    history_df = create_documents_df(spark, [prose(40, seed) for seed in range(100)])
    new_docs_df = create_documents_df(spark, [junk(40, 0), junk(40, 4)])
    assert rows(apply_quality_rules(new_docs_df).select("kept")) == [(True,)] * 2
    verdicts_df = apply_quality_rules(
        new_docs_df, history=sketch_signals(compute_document_metrics(history_df))
    )
    assert all(
        "symbols" in row.outliers and not row.kept for row in verdicts_df.collect()
    )


def test_sketches_merge_losslessly_and_estimate_quartiles_within_one_percent(spark):
    lengths = random.Random(1).choices(range(2, 200), k=300)
    texts = [" ".join(letter * length for letter in "abcdefghij") for length in lengths]
    metrics_df = compute_document_metrics(create_documents_df(spark, texts))
    full_sketch = sketch_signals(metrics_df)
    odd_sketch, even_sketch = (
        sketch_signals(metrics_df.filter(f"doc_id % 2 = {parity}")) for parity in (1, 0)
    )
    assert to_row_multiset(
        merge_sketches(odd_sketch.union(even_sketch))
    ) == to_row_multiset(full_sketch)
    thresholds = (
        compute_group_thresholds(full_sketch, tolerance=0, min_group_docs=1)
        .first()
        .limits
    )
    quartiles = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert tuple(thresholds["word_length"]) == pytest.approx(tuple(quartiles), rel=0.01)


def test_query_on_sample_data(spark, sample_dir):
    with measured_work(spark) as metrics:
        verdicts_df = queries.quality_rule_verdicts(spark, sample_dir)
        actual = rows(verdicts_df.select("doc_id", *COUNT_COLUMNS, "kept"))
    assert not metrics.ran(*PYTHON_PLAN_MARKERS)
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert Counter(row[:-1] for row in actual) == Counter(
        (i, *compute_expected_base_counts(t)) for i, t in texts
    )

    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(i), kept) for i, *_, failed, kept in actual if not failed
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
