"""Tests that each pipeline stage is applied and the remaining documents are packed."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from revloom.llm.tables import read_table
from revloom.llm.tokens import ID_TYPE
from revloom.sources.scratch import CHECKPOINT_DIR_KEY, snapshot
from tests.llm.corpus import (
    assert_contiguous_packing,
    compute_component_ids,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.llm.test_packing import compute_expected_chunks
from tests.llm.test_personal_data import seeds_of
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    compute_expected_fingerprint,
)
from tests.support import to_row_multiset, rows


@pytest.fixture(scope="module")
def after(spark, sample_dir, tmp_path_factory):
    """Return the input documents and each stage's output, read back from Parquet, by stage name."""
    output_dir = tmp_path_factory.mktemp("stages")
    docs_df = read_table(spark, sample_dir, "documents")
    results = {"reading": docs_df}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs_df, sample_dir).write.parquet(str(output_dir / name))
        docs_df = results[name] = spark.read.parquet(str(output_dir / name))
    return results


def collect_texts(docs_df):
    return rows(docs_df.select("doc_id", "text"))


def test_all_stages_except_last_preserve_document_schema(after):
    *document_dfs, _ = after.values()
    assert all(df.dtypes == after["reading"].dtypes for df in document_dfs)


def test_quality_filter_drops_low_quality_and_keeps_high_quality(after, sample_dir):
    assert to_row_multiset(after["quality_classifier"]) < to_row_multiset(
        after["reading"]
    )
    retained_texts = dict(collect_texts(after["quality_classifier"]))
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, doc_id in retained_texts) for doc_id, quality in labels
    )
    assert confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]


def test_near_dedup_keeps_lowest_id_per_group(after):
    input_texts = dict(collect_texts(after["quality_classifier"]))
    fingerprints = {
        doc_id: compute_expected_fingerprint(text)
        for doc_id, text in input_texts.items()
    }
    canonical_ids = set(
        compute_component_ids(
            fingerprints, find_pairs_within_distance(fingerprints, 3)
        ).values()
    )
    assert len(canonical_ids) < len(input_texts)
    assert sorted(collect_texts(after["simhash_near_dedup"])) == [
        (i, input_texts[i]) for i in sorted(canonical_ids)
    ]


def test_personal_data_is_redacted_and_other_texts_are_unchanged(after):
    input_texts = dict(collect_texts(after["simhash_near_dedup"]))
    redacted_rows = after["personal_data"].collect()
    assert any(map(seeds_of, input_texts.values())) and len(redacted_rows) == len(
        input_texts
    )
    for row in redacted_rows:
        assert not seeds_of(row.text) and row.n_chars == len(row.text)
        assert row.text == input_texts[row.doc_id] or set(
            input_texts[row.doc_id]
        ) & set("0123456789@")


def test_mixing_downsamples_and_upsamples_sources(after):
    mixed_counts = to_row_multiset(after["mixing"])
    assert set(mixed_counts) < set(to_row_multiset(after["personal_data"]))
    assert set(mixed_counts.values()) == {1, 2, 3}


def test_every_mixed_document_is_packed(after):
    packed_df = after["packing"].select("doc_id", "piece", "start", "length", "ids")
    assert to_row_multiset(packed_df) == Counter(
        compute_expected_chunks(collect_texts(after["mixing"]), 2048)
    )
    assert_contiguous_packing(after["packing"], 2048)


def test_stages_preserve_columns_with_conflicting_names(spark, odd_corpus_dir):
    base_df = read_table(spark, odd_corpus_dir, "documents")
    docs_df = with_conflicting_columns(base_df)
    (extra_values,) = to_row_multiset(docs_df.drop(*base_df.columns))
    *upstream_stages, (_, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in upstream_stages:
        docs_df = snapshot(stage(spark, docs_df, odd_corpus_dir), name).rows
        assert set(rows(docs_df.drop(*base_df.columns))) == {extra_values}
    packed_df = packing_stage(spark, docs_df, odd_corpus_dir).select(
        "doc_id", "piece", "start", "length", "ids"
    )
    assert to_row_multiset(packed_df) == Counter(
        compute_expected_chunks(collect_texts(docs_df), 2048)
    )


def test_end_to_end_with_edge_case_tables(spark, odd_corpus_dir):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    packed_df = corpus_pipeline.run(spark, odd_corpus_dir)
    assert len(set(checkpoint_dir.glob("*/*")) - existing_checkpoints) == 1
    assert assert_contiguous_packing(packed_df, 2048) > 1
    assert all(
        len(np.frombuffer(row.ids, ID_TYPE)) == row.length
        for row in packed_df.collect()
    )


def test_end_to_end_with_empty_tables(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
