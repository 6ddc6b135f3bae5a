"""Tests for model accuracy on held-out data and for the absence of data leakage."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from revloom.functions.instants import year_start
from revloom.models import next_year, recommendations, reverted_edits
from revloom.models.recommendations import Recommender
from revloom.plans import training
from revloom.queries import predictions
from revloom.queries.sql_parts import ATTRIBUTED_ROWS, REVISION_ROWS, UNIQUE_REVISIONS
from revloom.sources.scratch import snapshot
from revloom.sources.tables import read_revisions, read_table
from tests import made_up
from tests.support import (
    assert_matches_sql,
    parse_utc,
    to_row_multiset,
    measured_work,
    rows,
    run_sql,
)


@pytest.fixture
def revisions(spark, sample_dir):
    return read_revisions(spark, sample_dir)


def before(revisions, year):
    return revisions.filter(col("ts") < year_start(year)).repartition(3)


def read_report(output_dir):
    return json.loads((output_dir / training.REPORT_FILE).read_text())


def compute_auc(scores, labels):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labeled_scores = [
        (scores[key], label) for key, label in labels.items() if key in scores
    ]
    positive, negative = (
        [s for s, label in labeled_scores if label == target]
        for target in (True, False)
    )
    return (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2


def test_bot_classifier_is_accurate_without_leakage(
    spark, sample_dir, revisions, tmp_path
):
    labels = read_table(spark, sample_dir, "contributor_labels")
    scores = dict(rows(training.classify_bots(revisions, labels, str(tmp_path))))
    held_out = dict(
        rows(labels.filter("held_out").dropna().select("contributor", "is_bot"))
    )
    assert compute_auc(scores, held_out) > 0.85
    assert read_report(tmp_path)["auc"] == pytest.approx(
        compute_auc(scores, held_out), abs=1e-3
    )

    flipped_labels = labels.withColumn("is_bot", col("is_bot") != col("held_out"))
    retrained = training.classify_bots(
        revisions, flipped_labels, str(tmp_path / "again")
    )
    assert dict(rows(retrained)) == pytest.approx(scores)


def test_return_prediction_is_accurate_without_leakage(sample_dir, revisions, tmp_path):
    predicted = training.predict_contributor_return(revisions, 2014, str(tmp_path))
    scores = dict(rows(predicted.drop("n_revisions")))
    sql = f"SELECT contributor, bool_or(year = 2015) FROM {ATTRIBUTED_ROWS} GROUP BY contributor"
    auc = compute_auc(scores, dict(rows(run_sql(sample_dir, sql))))
    assert auc > 0.75 and read_report(tmp_path)["auc"] == pytest.approx(auc, abs=1e-3)

    past_only = next_year.predict_return(before(revisions, 2015), 2014)
    assert dict(rows(past_only.drop("n_revisions"))) == pytest.approx(scores)


def test_article_forecast_beats_baseline_without_leakage(
    sample_dir, revisions, tmp_path
):
    forecasts = rows(
        training.forecast_article_revisions(revisions, 2014, str(tmp_path))
    )
    sql = f"SELECT aid, count(DISTINCT rid) FILTER (year = 2015) FROM {REVISION_ROWS} GROUP BY aid"
    actual = dict(rows(run_sql(sample_dir, sql)))
    baseline_msle, model_msle = (
        np.mean(
            [
                (math.log1p(row[col_idx]) - math.log1p(actual[row[0]])) ** 2
                for row in forecasts
            ]
        )
        for col_idx in (1, 2)
    )
    assert model_msle < 0.7 * baseline_msle
    report = {
        "error": model_msle,
        "error_of_repeating": baseline_msle,
        "n_articles": len(forecasts),
    }
    assert read_report(tmp_path) == pytest.approx(report)

    past_only = next_year.forecast_revisions(before(revisions, 2015), 2014).drop(
        "n_last_year"
    )
    assert dict(rows(past_only)) == pytest.approx(
        {aid: forecast for aid, _, forecast in forecasts}
    )


def test_training_includes_earliest_years(spark):
    """Only 2002 and 2003 show that contributors with two edits return and the others do not."""
    edit_year_patterns = [[2002], [2002, 2002, 2003], [2014], [2014, 2014]]
    edits = [
        {
            "rid": rid,
            "contributor": f"user{user_id}",
            "ts": parse_utc(f"{year}-06-01T00:00:00"),
        }
        for user_id in range(200)
        for rid, year in enumerate(edit_year_patterns[user_id % 4])
    ]
    predicted = next_year.predict_return(
        made_up.create_revisions_df(spark, edits), 2014
    )
    scores = dict(rows(predicted.select("n_revisions", "score")))
    assert scores[1] < 0.2 and scores[2] > 0.8


def test_revert_prediction_is_accurate_without_leakage(sample_dir, revisions, tmp_path):
    def index_by_revision(df):
        return {(aid, rid): value for aid, rid, value in rows(df)}

    scores = index_by_revision(
        training.predict_reverted_edits(revisions, 2014, str(tmp_path))
    )
    sql = f"""SELECT aid, rid, coalesce(nullif(lag(sha1) OVER w, '') = lead(sha1) OVER w, false)
            AND sha1 IS DISTINCT FROM lag(sha1) OVER w
        FROM {UNIQUE_REVISIONS} WINDOW w AS (PARTITION BY aid ORDER BY ts, rid)"""
    auc = compute_auc(scores, index_by_revision(run_sql(sample_dir, sql)))
    assert auc > 0.85 and read_report(tmp_path)["auc"] == pytest.approx(auc, abs=1e-3)

    past_only = index_by_revision(
        reverted_edits.predict_reverts(before(revisions, 2015), 2014).drop("undone")
    )
    assert past_only and past_only == pytest.approx(
        {key: scores[key] for key in past_only}
    )


def test_contributor_clusters_are_compact_and_match_report(revisions, tmp_path):
    clustered = rows(training.cluster_contributors(revisions, str(tmp_path)))
    points = np.log1p([row[1:5] for row in clustered])
    labels = np.array([row[5] for row in clustered])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.98
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() < 0.12 * total_sum_of_squares
    reported = [list(cluster.values()) for cluster in read_report(tmp_path)["clusters"]]
    assert np.allclose(
        reported, np.column_stack([range(5), np.bincount(labels), centroids])
    )


def get_edited_articles(data_dir, predicate):
    edited = defaultdict(set)
    sql = f"SELECT contributor, aid FROM {ATTRIBUTED_ROWS} WHERE {predicate}"
    for user, aid in rows(run_sql(data_dir, sql)):
        edited[user].add(aid)
    return edited


def assert_valid_suggestions(suggestions, data_dir):
    """Assert that each eligible contributor gets ten new articles, or all that remain.

    Return the candidate articles for each eligible contributor.
    """
    history = get_edited_articles(data_dir, "year < 2014")
    all_articles = set().union(*history.values())
    candidates = {
        user: all_articles - edited
        for user, edited in history.items()
        if len(edited) >= 5
    }
    ranks = [
        (user, i + 1)
        for user, unseen in candidates.items()
        for i in range(min(10, len(unseen)))
    ]
    assert sorted(row[:2] for row in suggestions) == sorted(ranks)
    assert len(
        {(user, aid) for user, _, aid in suggestions if aid in candidates[user]}
    ) == len(ranks)
    return candidates


def test_recommendations_beat_random_baseline_without_leakage(
    sample_dir, revisions, tmp_path
):
    result = training.recommend_articles(revisions, 2014, str(tmp_path))
    suggestions = rows(result)
    candidates = assert_valid_suggestions(suggestions, sample_dir)
    held_out = get_edited_articles(sample_dir, "year >= 2014")
    hits = sum(aid in held_out[user] for user, _, aid in suggestions)
    random_hits = sum(
        10 * len(held_out[user] & unseen) / len(unseen)
        for user, unseen in candidates.items()
    )
    assert hits > 3.5 * random_hits
    report = read_report(tmp_path)
    assert (report["hits"], report["random_hits"]) == pytest.approx((hits, random_hits))
    assert to_row_multiset(
        Recommender(before(revisions, 2014), 2014).suggest()
    ) == to_row_multiset(result)


@pytest.fixture
def two_communities(spark, monkeypatch):
    """Stub a large community and one with few articles left to suggest.

    Return the edited articles and community labels, both keyed by contributor.
    """
    edited = {
        str(n): {(n + step * step) % 300 for step in range(60)} for n in range(200)
    }
    edited |= {"few": set(range(298, 305)), "more": set(range(296, 307))}
    labels = {user: int(user.isdigit()) for user in edited}
    members = spark.createDataFrame(
        list(labels.items()), "contributor string, label bigint"
    )
    members_snapshot = snapshot(members, "members")
    monkeypatch.setattr(
        recommendations, "find_communities", lambda edges: members_snapshot
    )
    return edited, labels


@pytest.mark.parametrize(
    "longest_list", [None, 7], ids=["in one row", "place by place"]
)
def test_suggestions_rank_by_community_then_global_popularity(
    spark, monkeypatch, two_communities, longest_list
):
    edited, labels = two_communities
    edges = [
        {"contributor": user, "aid": aid}
        for user, aids in edited.items()
        for aid in aids
    ]
    edits = [
        edge | {"rid": rid, "ts": parse_utc("2013-01-01T00:00:00")}
        for rid, edge in enumerate(edges)
    ]

    def rank_by_popularity(users):
        n_editors = Counter(aid for user in users for aid in edited[user])
        return sorted(n_editors, key=lambda aid: (-n_editors[aid], aid))

    expected = Counter()
    for label in (0, 1):
        members = [user for user in edited if labels[user] == label]
        ranked_articles = dict.fromkeys(
            rank_by_popularity(members) + rank_by_popularity(edited)
        )
        for user in members:
            unseen = [aid for aid in ranked_articles if aid not in edited[user]]
            expected.update(
                (user, rank, aid) for rank, aid in enumerate(unseen[:10], 1)
            )

    if longest_list:
        monkeypatch.setattr(recommendations, "_LONGEST_LIST", longest_list)
    recommender = Recommender(made_up.create_revisions_df(spark, edits), 2014)
    with measured_work(spark) as metrics:
        assert to_row_multiset(recommender.suggest()) == expected
    assert longest_list or metrics.rows_shuffled < 1.8 * len(edges)


def test_recommendations_are_valid_on_edge_case_tables(spark, odd_dir, tiny_slices):
    assert_valid_suggestions(
        rows(predictions.recommend_articles(spark, odd_dir)), odd_dir
    )


@pytest.mark.parametrize(
    ("query", "valid", "subjects"),
    [
        (
            predictions.classify_bots,
            "score BETWEEN 0 AND 1",
            f"SELECT DISTINCT contributor FROM {ATTRIBUTED_ROWS}",
        ),
        (
            predictions.predict_contributor_return,
            "score BETWEEN 0 AND 1",
            f"""SELECT contributor, count(DISTINCT rid) AS n_revisions FROM {ATTRIBUTED_ROWS}
                WHERE year = 2014 GROUP BY contributor""",
        ),
        (
            predictions.forecast_article_revisions,
            "forecast BETWEEN 0 AND 1e6",
            f"""SELECT aid, count(DISTINCT rid) FILTER (year = 2014) AS n_last_year
                FROM {REVISION_ROWS} WHERE year < 2015 GROUP BY aid""",
        ),
        (
            predictions.predict_reverted_edits,
            "score BETWEEN 0 AND 1",
            f"SELECT aid, rid FROM {UNIQUE_REVISIONS} WHERE year >= 2014",
        ),
        (
            predictions.cluster_contributors,
            "cluster BETWEEN 0 AND 4",
            f"""SELECT contributor, count(DISTINCT rid) AS n_revisions,
                    count(DISTINCT aid) AS n_articles, count(DISTINCT day) AS n_days,
                    max(day) - min(day) AS span_days
                FROM {ATTRIBUTED_ROWS} GROUP BY contributor""",
        ),
    ],
    ids=["bots", "returns", "forecasts", "reverts", "types"],
)
def test_every_entity_in_edge_case_tables_gets_a_valid_prediction(
    spark, odd_dir, tiny_slices, query, valid, subjects
):
    predicted = query(spark, odd_dir)
    assert_matches_sql(
        predicted.filter(valid).select(predicted.columns[:-1]), odd_dir, subjects
    )
