"""Test word-level diffs against a dynamic programming longest common subsequence (LCS) reference."""

import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from revloom.functions.words import lcs_length
from revloom.operators.differences import diff_revision_texts
from revloom.queries import pages
from revloom.queries.sql_parts import LOADED_ARTICLES, elements_sql, text_sql
from tests.made_up import page_xml, revision_xml
from tests.support import to_row_multiset, rows, run_sql

small_vocabulary_lists = st.lists(st.sampled_from("abcd"), max_size=25)


def compute_lcs_length(old, new):
    row = [0] * (len(old) + 1)
    for new_word in new:
        prev_row, row = row, [0]
        for i, old_word in enumerate(old):
            row.append(
                prev_row[i] + 1
                if new_word == old_word
                else max(row[i], prev_row[i + 1])
            )
    return row[-1]


@given(small_vocabulary_lists, small_vocabulary_lists, st.integers(1, 30))
def test_lcs_length_is_independent_of_block_size(old, new, block_size):
    assert lcs_length(old, new, block_size) == compute_lcs_length(old, new)


def test_diffs_long_text_with_changes_throughout(spark):
    old = [f"word{i}" for i in range(30_000)]
    new = [word if i % 10 else "changed twice" for i, word in enumerate(old)]
    revisions = [
        revision_xml(1, "2013-01-01T00:00:00Z", "ann", " ".join(words))
        for words in (old, new)
    ]
    pages_df = spark.createDataFrame(
        [(page_xml(1, "Long", *revisions),)], "page_xml string"
    )
    actual = rows(
        diff_revision_texts(pages_df).select("n_kept", "n_added", "n_removed")
    )
    assert actual == [(0, 30_000, 0), (27_000, 6_000, 3_000)]


def test_query_on_edge_case_tables(spark, odd_dir):
    sql = f"""SELECT record_id, revisions,
            [{text_sql("x", "text")} FOR x IN {elements_sql("page_xml", "revision")}]
        FROM {LOADED_ARTICLES} JOIN raw_pages USING (record_id)"""
    expected = Counter()
    for record_id, revisions, texts in rows(run_sql(odd_dir, sql)):
        words = [re.findall("[^ \t\r\n]+", text) for text in ["", *texts]]
        for pos, (rid, contributor, _) in enumerate(revisions):
            old, new = words[pos : pos + 2]
            n_kept = compute_lcs_length(old, new)
            expected[
                record_id,
                pos,
                rid,
                contributor,
                n_kept,
                len(new) - n_kept,
                len(old) - n_kept,
            ] += 1
    assert (
        expected
        and to_row_multiset(pages.diff_revision_texts(spark, odd_dir)) == expected
    )
