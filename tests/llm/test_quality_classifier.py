"""Tests for positive-unlabeled learning on held-out data. Low-quality text is synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from revloom.llm import queries
from revloom.llm.quality_classifier import score_documents, train_classifier
from revloom.llm.text_features import text_features
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    junk,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import measured_work, rows

EXAMPLES_SCHEMA = "features array<double>, is_trusted boolean, is_good boolean"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def create_overlapping_clusters(spark, prior, seed):
    """Create overlapping positive and negative clusters, with a third of the positives trusted."""
    rng = np.random.default_rng(seed)
    is_good = rng.random(6_000) < prior
    points = rng.normal(size=(6_000, 2)) + 3 * is_good[:, None]
    is_trusted = is_good & (rng.random(6_000) < 1 / 3)
    return create_df(
        spark,
        list(zip(points.tolist(), is_trusted.tolist(), is_good.tolist())),
        EXAMPLES_SCHEMA,
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_learns_prior_and_near_optimal_boundary_without_negative_labels(spark, prior):
    classifier = train_classifier(
        create_overlapping_clusters(spark, prior, seed=1).drop("is_good")
    )
    assert classifier.prior == pytest.approx(prior, abs=0.03)
    test_df = create_overlapping_clusters(spark, prior, seed=2)
    scored_df = test_df.select(
        "features", classifier.probability(col("features")), "is_good"
    )
    points, scores, is_good = map(np.array, zip(*rows(scored_df)))
    true_log_odds = 3 * points.sum(axis=1) - 9 + np.log(prior / (1 - prior))
    assert (
        np.mean((scores > 0.5) == is_good)
        > np.mean((true_log_odds > 0) == is_good) - 0.02
    )


@pytest.mark.parametrize("assumed", [0.45, 0.52])
def test_learned_weights_minimize_non_negative_risk(spark, assumed):
    """If the prior is overestimated, the unbiased risk alone is unbounded below."""
    train_df = create_overlapping_clusters(spark, prior=0.5, seed=3)
    points, is_trusted, _ = map(np.array, zip(*rows(train_df)))

    def compute_risk(weights):
        log_odds = points @ weights[1:] + weights[0]
        positive_loss = np.logaddexp(0, -log_odds)
        negative_loss = np.logaddexp(0, log_odds)
        negative_risk = (
            negative_loss.mean() - assumed * negative_loss[is_trusted].mean()
        )
        penalty = 0.1 / is_trusted.sum() * (weights @ weights) / 2
        return (
            assumed * positive_loss[is_trusted].mean() + max(negative_risk, 0) + penalty
        )

    classifier = train_classifier(train_df, assumed, l2=0)
    learned_weights = np.array([classifier.bias, *classifier.weights])
    noise = (
        np.random.default_rng(1).normal(size=(900, 3))
        * np.geomspace(0.01, 3, 900)[:, None]
    )
    assert (
        compute_risk(learned_weights)
        < min(map(compute_risk, learned_weights + noise)) + 1e-4
    )


@pytest.mark.parametrize("table", [[], [([1.0], None, None), (None, True, None)]])
def test_accepts_all_documents_when_no_examples_are_trusted(spark, table):
    classifier = train_classifier(create_df(spark, table, EXAMPLES_SCHEMA))
    scored_df = score_documents(create_documents_df(spark, [junk(40, 0)]), classifier)
    assert rows(scored_df.select("score")) == [(1.0,)]


def test_training_extracts_features_once_per_text(spark):
    docs_df = create_documents_df(
        spark, [None, "", "$$$ !!!", "Some plain words, in a sentence."]
    )
    is_trusted = col("text").startswith("Some").alias("is_trusted")
    train_df = docs_df.select(text_features("text").alias("features"), is_trusted)
    with measured_work(spark) as metrics:
        assert train_classifier(train_df, prior=0.25).weights
    # AQE prints the initial plan after the final one; strip it to avoid counting nodes twice.
    executed_plans = [plan.partition("Initial Plan")[0] for plan in metrics.plans]
    assert max(plan.count("ArrowEvalPython (") for plan in executed_plans) == 1


def test_scores_unseen_and_edge_case_texts(spark):
    train_texts = [
        junk(40 + i, i // 5) if i % 5 == 0 else prose(40 + i, i) for i in range(400)
    ]
    is_trusted = (col("doc_id") % 5 > 2).alias("is_trusted")
    train_df = create_documents_df(spark, train_texts).select(
        text_features("text").alias("features"), is_trusted
    )
    positives, negatives = (
        [generate(90, seed) for seed in range(500, 508)] for generate in (prose, junk)
    )
    test_texts = [
        *positives,
        *negatives,
        None,
        "",
        " ",
        "\0😀",
        "x" * 10**6,
        prose(100_000, 1),
    ] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, test_texts, [None, 1] * (len(test_texts) // 2))
    )
    scored_df = score_documents(docs_df, train_classifier(train_df))
    assert scored_df.columns == docs_df.columns

    results = rows(scored_df.select("text", "score"))
    scores = dict(results)
    assert len(results) == len(test_texts) and len(set(results)) == len(scores)
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    assert max(map(scores.get, negatives)) < 0.7 <= min(map(scores.get, positives))


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    results = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert sorted(results) == sorted(doc_id for doc_id, _ in docs)
    for row in results.values():
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= 0.7,
        )
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    for quality in (0, 1):
        predictions = [
            results[i].predicted
            for i, label, _ in labels
            if label == quality and is_held_out(i)
        ]
        assert predictions.count(quality) >= 0.85 * len(predictions) > 0

    trusted_labels = [row for row in labels if row[1] == 1 and not is_held_out(row[0])]
    stripped_docs = [(doc_id, text, None, None, None) for doc_id, text in docs]
    stripped_dir = write_tables(
        tmp_path, documents=stripped_docs, labels=trusted_labels
    )
    rescored_df = queries.quality_scores(spark, stripped_dir)
    expected = {doc_id: row.score for doc_id, row in results.items()}
    assert dict(rows(rescored_df.select("doc_id", "score"))) == pytest.approx(
        expected, abs=1e-6
    )
