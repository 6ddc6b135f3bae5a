"""Test the schemas and row coverage of the built-in corpus queries on edge-case and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.types import StructType

from revloom.llm import queries
from revloom.llm.batches import MAX_BATCH_BYTES_KEY
from tests.llm.corpus import read_stored_rows
from tests.support import to_row_multiset, measured_work, setting

# Maps each query to its input table and the schema of its leading output columns.
QUERIES = {
    queries.simhash_groups: (
        "documents",
        "doc_id long, fingerprint string, component_id long",
    ),
    queries.quality_rule_verdicts: (
        "documents",
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean",
    ),
    queries.packed_pieces: (
        "documents",
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
        "offset long",
    ),
    queries.mixed_sources: (
        "documents",
        "doc_id long, domain string, lang string, source string, n_tokens long, epoch int",
    ),
    queries.url_verdicts: (
        "pages",
        "page_id long, host string, path string, rule string, verdict string",
    ),
    queries.repeated_passages: (
        "documents",
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    ),
    queries.personal_data_spans: (
        "documents",
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
        "spans string",
    ),
    queries.embedding_groups: (
        "embeddings",
        "vec_id long, n_links long, component_id long, kept boolean",
    ),
    queries.quality_scores: (
        "documents",
        "doc_id long, held_out boolean, score double, predicted int",
    ),
}
parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


@parametrize_queries
def test_empty_input_returns_expected_schema_and_no_rows(
    spark, empty_corpus_dir, query
):
    result_df = query(spark, empty_corpus_dir)
    leading_schema = StructType.fromDDL(QUERIES[query][1])
    assert (
        result_df.schema[: len(leading_schema)].simpleString()
        == leading_schema.simpleString()
    )
    assert result_df.collect() == []


@parametrize_queries
def test_preserves_row_ids_on_edge_case_input(spark, odd_corpus_dir, query):
    with measured_work(spark) as metrics:
        result_df = query(spark, odd_corpus_dir)
        output_rows = result_df.collect()
    assert not metrics.ran("CartesianProduct", "NestedLoopJoin")
    input_ids = Counter(
        read_stored_rows(odd_corpus_dir, QUERIES[query][0], result_df.columns[0])
    )
    output_ids = Counter(
        row[:1] for row in output_rows if not row.asDict().get("piece")
    )
    if query is queries.mixed_sources:
        assert output_ids and set(output_ids) <= set(input_ids)
    else:
        assert output_ids == input_ids


@pytest.mark.parametrize(
    "query",
    [queries.simhash_groups, queries.packed_pieces, queries.repeated_passages],
    ids=lambda query: query.__name__,
)
def test_results_are_independent_of_batch_size(spark, odd_corpus_dir, query):
    with setting(spark, MAX_BATCH_BYTES_KEY, "2000"):
        small_batch_rows = to_row_multiset(query(spark, odd_corpus_dir))
    assert small_batch_rows == to_row_multiset(query(spark, odd_corpus_dir))
